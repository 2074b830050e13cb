WITH phrases (phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), texts AS (
    SELECT row_no, doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
), placed AS (
    SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), runs AS (
    SELECT row_no, place,
        [word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text] AS run
    FROM placed
    WINDOW text AS (PARTITION BY row_no ORDER BY place)
), places AS (
    SELECT row_no, place, label FROM runs JOIN phrases ON run[1] = phrase[1]
    WHERE run[1 : len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
