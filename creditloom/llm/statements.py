"""DuckDB reference queries that define expected corpus job output independently of Spark."""

# Assumes each source is a plain lowercase name, which is used directly as the host.
DOCUMENT_QUALITY_SQL = r"""
WITH parts AS (
    SELECT doc_id, nullif(source, '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) r(step)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated.n_repeat_words, 0) AS n_repeated,
        concat_ws('|',
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeated > 30 * n_words, 'repetitive', NULL),
            if(100 * n_dup_lines > 50 * len(lines), 'duplicate_lines', NULL),
            if(n_symbols > 0.1::DOUBLE * n_words, 'symbols', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL)
        ) AS failed_rules
    FROM parts LEFT JOIN repeated USING (doc_id)
), tallies AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS n_failed
    FROM judged WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(n_failed / n) AS mean, mean * (1 - mean) AS spread, avg(1 / n) AS inverse_size,
        var_pop(n_failed / n) - spread * inverse_size AS between_hosts,
        if(between_hosts > 0,
            least(greatest(spread * (1 - inverse_size) / between_hosts - 1, 2), 1000), 1000
        ) AS strength
    FROM tallies
), hosts AS (
    SELECT host, (n_failed + mean * strength) / (n + strength) AS rate,
        rate - 1.645 * sqrt(rate * (1 - rate) / (n + strength + 1)) > 0.5 AS is_rejected
    FROM tallies, moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeated AS n_repeat_words,
    n_words < 20 OR 100 * n_repeated > 30 * n_words AS base_failed,
    failed_rules = '' AND is_rejected IS NOT TRUE AS kept,
    host, rate AS host_failure_rate, is_rejected IS TRUE AS host_rejected, failed_rules
FROM judged LEFT JOIN hosts USING (host)
"""
