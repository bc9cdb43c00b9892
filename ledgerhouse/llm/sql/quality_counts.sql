WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT row_no, unnest(range(len(words))) AS place,
           unnest(words) AS word1, unnest(words[2:]) AS word2, unnest(words[3:]) AS word3
    FROM texts
), repeated AS (
    SELECT row_no, place
    FROM triples
    WHERE word3 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, word1, word2, word3) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS covered_words
    FROM repeated, range(3) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
