"""Byte-level BPE encoding and decoding of text columns. Neither needs a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import binary_array, flatten_values
from tallydock.llm.bpe_codec import BpeCodec, read_settings
from tallydock.llm.tasks import ship_package, make_text_udf
from tallydock.llm.tokenizer_files import TokenizerFile


def encode(
    docs: DataFrame, tokenizer_path: str, *, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize the ``text`` column, adding ``token_ids`` and ``n_tokens``.

    Every row, including duplicates, is encoded independently and without truncation. Null text is treated as empty
    and has no tokens. A very long text needs about 12 bytes of memory per input byte. Empty input gives empty output.
    Other columns pass through, unless they have the name of an output column, in which case they are overwritten.

    Args:
        tokenizer_path: Path to a byte-level BPE tokenizer in the ``tokenizers`` JSON format.
        packed: Return the ids as little-endian unsigned 32-bit integers in a binary column instead of an array.
        decoded: Also add ``decoded``, the text that the ids decode to, in the same pass.
    """
    tokenizer_file = _load_tokenizer_file(docs.sparkSession, tokenizer_path)
    types = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    if decoded:
        types["decoded"] = "string"

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = tokenizer_file.built(BpeCodec)
        ids = codec.encode(texts)
        columns = [
            binary_array(*flatten_values(ids)) if packed else ids,
            ids.value_lengths().cast(pa.int64()),
        ]
        return pa.StructArray.from_arrays(
            [*columns, codec.decode(ids)] if decoded else columns, list(types)
        )

    result_type = ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())
    result = make_text_udf(docs.sparkSession, encode_batch, result_type)("text")
    return docs.withColumns({name: result[name] for name in types})


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded`` column, keeping special tokens.

    A null array is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_file = _load_tokenizer_file(encoded_df.sparkSession, tokenizer_path)
    ship_package(encoded_df.sparkSession)
    decode_udf = F.arrow_udf(
        lambda ids: tokenizer_file.built(BpeCodec).decode(ids), "string"
    )
    ids = F.coalesce(F.array_compact("token_ids"), F.array()).cast("array<bigint>")
    return encoded_df.withColumn("decoded", decode_udf(ids))


def _load_tokenizer_file(spark: SparkSession, tokenizer_path: str) -> TokenizerFile:
    tokenizer_file = TokenizerFile.read(spark, tokenizer_path)
    read_settings(tokenizer_file.content.value)
    return tokenizer_file
