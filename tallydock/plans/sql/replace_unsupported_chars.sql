-- Names and narratives without the characters that the warehouse cannot store.
WITH replaced AS (
    SELECT *, list_transform([holder_name, narrative], lambda text: regexp_replace(
        regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '  ', 'g'),
        '[\x1A\x{FFFD}]|[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]', ' ', 'g')) AS texts
    FROM ledger_postings
)
SELECT posting_id, proc_instance_id, texts[1] AS holder_name, texts[2] AS narrative,
       (texts[1] IS DISTINCT FROM r.holder_name OR texts[2] IS DISTINCT FROM r.narrative) AS changed
FROM replaced r
