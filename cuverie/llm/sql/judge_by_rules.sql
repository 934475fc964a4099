WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(list_transform(string_split(body, chr(10)),
                                      lambda line: trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))),
                       lambda line: line <> '') AS lines,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS raw_lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_id, place, word, lead(word) OVER reading AS second, lead(word, 2) OVER reading AS third
    FROM placed WINDOW reading AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, word, second, third) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(raw_lines) - len(list_distinct(raw_lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(body, '\p{Lu}')) AS capitals,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS letterless,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[-*•‣◦]'))) AS bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)$'))) AS ellipses,
           len(list_filter(lines, lambda line: regexp_matches(line, '[.!?"»”。！？]$'))) AS finished
    FROM parts LEFT JOIN covered USING (row_id)
), judged AS (
    SELECT *, [n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words, 2 * capitals > word_chars,
               word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 10 * n_dup_lines > 3 * n_lines,
               5 * letterless > n_words, 10 * bullets > 9 * n_lines, 10 * ellipses > 3 * n_lines,
               100 * finished < 12 * n_lines] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] OR fails[2] AS base_failed,
       NOT list_contains(fails[1:4], true) AND len(list_filter(fails[5:], lambda failed: failed)) <= 2 AS kept,
       2 AS policy_version,
       list_sum(list_transform(fails, lambda failed, place: failed::INTEGER << (place - 1)))::BIGINT AS failed_bits,
       coalesce(array_to_string(list_filter(
           ['too_short', 'repetitive', 'symbol_heavy', 'shouting', 'odd_word_length', 'repeated_lines', 'few_letters',
            'bullet_list', 'trailing_off', 'unfinished_lines'],
           lambda name, place: fails[place]), ','), '') AS failed_rules
FROM judged
