-- Each language's 2,000 most tightly bound phrases, from the counts of all phrases of up to three words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), triples AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+', 0) AS words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM triples)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING count(*) >= 10
), held AS (
    SELECT lang, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase, f
    FROM counts WHERE len(words) = 3
), cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k
    FROM counts c ANTI JOIN held h ON h.lang = c.lang AND h.phrase = c.phrase AND 100 * h.f >= 50 * c.f
), weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r,
           (1000000 * c.f::HUGEINT * c.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM triples GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
