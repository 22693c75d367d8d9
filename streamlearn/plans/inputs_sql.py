"""Shared DuckDB SQL fragments for decoding, parsing, tokenization and hashing."""

# Matches, in hex: one UTF-8 character, its longest valid prefix, or a single invalid byte.
_UTF8_SEQUENCE = (
    "[0-7].|(?:C[2-9A-F]|D.)(?:[89AB].)?"
    "|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|.."
)
_WHITESPACE = r"[ \t\n\x0B\f\r]"
_NUMBER = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_NUMBERS = f"{_NUMBER}(?:,{_NUMBER})*"
_INDICES = " *[0-9]+ *(?:, *[0-9]+ *)*"
_SPARSE = rf"\( *[0-9]+ *, *\[(?:{_INDICES}| *)\] *, *\[(?:{_NUMBERS}| *)\] *\)"
_VECTOR = rf" *(?:\[{_NUMBERS}\]|{_SPARSE}) *"
_POINT = rf" *\({_NUMBER},{_VECTOR}\) *"

# DuckDB lowercases one character at a time, so it misses Unicode's word-final sigma rule.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}.:\x27"
_FINAL_SIGMA = (
    f"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*(?:[^{_CASED}{_IGNORABLE}]|$))"
)

_UINT32_MODULUS = 2**32


def decoded(column: str) -> str:
    """Return SQL that decodes UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    sequences_sql = f"regexp_extract_all(hex({column}), '{_UTF8_SEQUENCE}')"
    chars_sql = f"[coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN {sequences_sql}]"
    return f"coalesce(try(decode({column})), array_to_string({chars_sql}, ''))"


def _rotate_left_sql(expr: str, bits: int) -> str:
    return (
        f"(({expr}) * {2**bits} % {_UINT32_MODULUS} + ({expr}) // {2 ** (32 - bits)})"
    )


def period(timestamp_col: str, seconds: int) -> str:
    """Return SQL for the index of the tumbling window that contains a timestamp."""
    return f"CAST(floor(epoch_us({timestamp_col}) / {seconds}e6) AS BIGINT)"


def tokens(text_col: str) -> str:
    """Return SQL that splits a text column into a list of lowercase tokens."""
    dotted_i_sql = f"replace({text_col}, 'İ', 'i' || chr(775))"
    final_sigma_sql = rf"regexp_replace({dotted_i_sql}, '{_FINAL_SIGMA}', '\1ς\2', 'g')"
    return f"""
        CASE WHEN regexp_full_match({text_col}, '{_WHITESPACE}+') THEN []
        ELSE string_split(regexp_replace(
            regexp_replace(lower({final_sigma_sql}), '{_WHITESPACE}+$', ''), '{_WHITESPACE}', ' ', 'g'), ' ') END"""


MESSAGES = f"""
SELECT topic, msg_partition, msg_offset, {decoded("msg_key")} AS sender,
       {decoded("msg_value")} AS words, msg_ts
FROM input_messages
"""

LABELLED_LINES = f"""
SELECT topic, msg_partition, msg_offset, raw_text, label, split_part(raw_text, ';', 2) AS words,
       CASE WHEN raw_text IS NULL THEN 'null_value'
            WHEN NOT contains(raw_text, ';') THEN 'no_separator'
            WHEN label IS NULL THEN 'bad_label'
            WHEN label < 0 THEN 'negative_label' END AS reason
FROM (
    SELECT *, try_cast(regexp_extract(raw_text, '^{_WHITESPACE}*([+-]?[0-9]+){_WHITESPACE}*;', 1) AS INT)
              AS label
    FROM (SELECT *, {decoded("msg_value")} AS raw_text FROM training_messages)
)
"""


def token_hash_ctes(source_query: str) -> str:
    """Return CTEs that tokenize and hash the `words` column of a query.

    `texts` adds a `text_no` to the query, `occurrences` has one row per token with its `hash`
    (MurmurHash3 x86 32-bit, seed 42) and `bucket_no`, and `terms` has the `tf` per text and bucket.
    """
    byte_sql = "CAST('0x' || substr(hex(token), 2 * j + 1, 2) AS HUGEINT)"
    mix_block_sql = f"{_rotate_left_sql(f'word * {0xCC9E2D51} % {_UINT32_MODULUS}', 15)} * {0x1B873593} % {_UINT32_MODULUS}"
    mix_state_sql = f"({_rotate_left_sql('xor(state, block)', 13)} * 5 + {0xE6546B64}) % {_UINT32_MODULUS}"
    return f"""
    texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM ({source_query})),
    tokens AS MATERIALIZED (SELECT text_no, unnest({tokens("words")}) AS token FROM texts),
    token_words AS (
        SELECT token, [coalesce(list_sum([{byte_sql} << (8 * (j - i))
                                          FOR j IN range(i, least(i + 4, strlen(token)))]), 0)
                       FOR i IN range(0, strlen(token) + 1, 4)] AS words
        FROM (SELECT DISTINCT token FROM tokens)
    ),
    hashes AS (
        SELECT token,
               list_reduce(blocks[:-2], lambda state, block: {mix_state_sql}, 42::HUGEINT) AS body,
               xor(xor(body, blocks[-1]), strlen(token)) AS a,
               xor(a, a >> 16) * {0x85EBCA6B} % {_UINT32_MODULUS} AS b,
               xor(b, b >> 13) * {0xC2B2AE35} % {_UINT32_MODULUS} AS c,
               CAST((xor(c, c >> 16) + {_UINT32_MODULUS // 2}) % {_UINT32_MODULUS} - {_UINT32_MODULUS // 2} AS BIGINT) AS hash
        FROM (SELECT token, [{mix_block_sql} FOR word IN words] AS blocks FROM token_words)
    ),
    occurrences AS (
        SELECT text_no, token, hash, CAST((hash % 1000 + 1000) % 1000 AS INT) AS bucket_no
        FROM tokens JOIN hashes USING (token)
    ),
    terms AS (SELECT text_no, bucket_no, count(*) AS tf FROM occurrences GROUP BY ALL)
    """


def _numeric_lines_sql(
    table: str, pattern: str, dimension: int, bad_label: str = "false"
) -> str:
    label_sql = r"try_cast(regexp_extract(bare, '^\(([^,]*)', 1) AS DOUBLE)"

    def parse_list_sql(list_pattern: str, data_type: str) -> str:
        items_sql = (
            f"regexp_extract_all(regexp_extract(bare, '{list_pattern}', 1), '[^,]+')"
        )
        return f"[try_cast(item AS {data_type}) FOR item IN {items_sql}]"

    numbers_sql = parse_list_sql(r"\[([^\[]*)\]\)*$", "DOUBLE")
    indices_sql = parse_list_sql(r"\[([^\[]*)\],", "HUGEINT")
    return rf"""
    SELECT *, {period("file_ts", 5)} AS batch_id,
        CASE WHEN NOT regexp_full_match(line, '{pattern}')
               OR len([x FOR x IN numbers || [label] IF isfinite(x) IS NOT TRUE]) > 0
               OR is_sparse AND (len(indices) <> len(numbers)
                                 OR indices <> list_sort(list_distinct(indices))
                                 OR list_max(indices) >= size) THEN 'malformed'
             WHEN IF(is_sparse, size, len(numbers)) <> {dimension} THEN 'wrong_dimension'
             WHEN {bad_label} THEN 'bad_label' END AS reason,
        IF(is_sparse,
           [coalesce(numbers[list_position(indices, i)], 0) FOR i IN range({dimension})],
           numbers) AS features
    FROM (
        SELECT *, replace(line, ' ', '') AS bare, contains(bare, '],[') AS is_sparse,
               {label_sql if pattern == _POINT else "0::DOUBLE"} AS label,
               try_cast(regexp_extract(bare, '([0-9]+),\[[^\[]*\],', 1) AS HUGEINT) AS size,
               {indices_sql} AS indices, {numbers_sql} AS numbers
        FROM {table}
    )
    """


VECTORS = _numeric_lines_sql("vector_lines", _VECTOR, 3)
POINTS = _numeric_lines_sql("point_lines", _POINT, 3)
REGRESSION_POINTS = _numeric_lines_sql("regression_lines", _POINT, 8)
BINARY_POINTS = _numeric_lines_sql(
    "binary_lines", _POINT, 8, bad_label="label NOT IN (0, 1)"
)
