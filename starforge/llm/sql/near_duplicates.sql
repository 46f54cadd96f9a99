WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingled AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER reading,
        lead(word, 2) OVER reading, lead(word, 3) OVER reading, lead(word, 4) OVER reading) AS shingle
    FROM placed
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), held AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), linked AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN linked ON target = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)
GROUP BY ALL
