-- The ten best documents for each benchmark item by BM25 in whole numbers, from the score of every pair.
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT false, item_id, text FROM benchmark
),
counted AS (
    SELECT is_document, id, term, count(*) AS tf
    FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS found(term)
    GROUP BY ALL
),
postings AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM counted WHERE is_document
),
scored AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (25 + 75 * n * n_documents // n_terms)))
           )::BIGINT AS score
    FROM counted AS asked JOIN postings USING (term)
    WHERE NOT asked.is_document
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 10
