"""Document-level text metrics, as Spark SQL expressions over a non-null ``text`` column.

Each expression is independent and evaluated per row, so unused metrics cost nothing and none
requires a shuffle.
"""

from string import ascii_lowercase, ascii_uppercase

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"r'[^{WHITESPACE_CHARS}]+'"


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ascii_lower(value: str) -> str:
    """Build SQL that lower-cases A-Z in ``value``, leaving other characters unchanged."""
    return f"translate({value}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _char_count_sql(char_class: str) -> str:
    return f"length(regexp_replace(text, r'[^{char_class}]+', ''))"


def _repeated_word_count_sql(width: int) -> str:
    """Build SQL that counts the words covered by repeated n-grams of ``width`` words.

    Sorting makes duplicates adjacent. The first pass sorts integers that pack a partial n-gram hash
    (high bits) and its position (low bits); only n-grams with matching hashes are sorted as text.
    """
    ngram_words = [f"words[at + {offset}]" for offset in range(width)]

    def find_duplicates_sql(array_sql: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(row) for row in ("r", "get(s, i - 1)", "get(s, i + 1)")
        )
        return sql_let(
            "s",
            f"sort_array({array_sql})",
            f"filter(s, (r, i) -> {key} IN ({prev_key}, {next_key}))",
        )

    packed_key = f"shiftleft(bigint(hash({', '.join(ngram_words[::2])})), 32) + at"
    packed_keys = f"transform(sequence(0, size(words) - {width}), at -> {packed_key})"
    candidates = f"transform({find_duplicates_sql(packed_keys, 'shiftright({}, 32)')}, n -> int(n & {2**32 - 1}))"
    ngrams = f"transform({candidates}, at -> struct(concat_ws(' ', {', '.join(ngram_words)}) AS key, at))"
    coverage = (
        f"aggregate(transform(places, (at, i) -> least({width}, at - get(places, i - 1))), 0,"
        " (total, added) -> total + added)"
    )
    count = sql_let(
        "places", f"sort_array({find_duplicates_sql(ngrams, '{}.key')}.at)", coverage
    )
    return f"IF(size(words) > {width}, {count}, 0)"


_WORDS_SQL = f"regexp_extract_all(text, {WORD_PATTERN}, 0)"
_CONSECUTIVE_REPEATS_SQL = "size(filter(words, (w, i) -> w = get(words, i - 1)))"
_LINES_SQL = rf"filter(split(text, r'\n'), line -> line RLIKE {WORD_PATTERN})"
# A prose word has no capitals after its first letter and at most one trailing punctuation mark.
_PROSE_WORDS_SQL = (
    r"regexp_extract_all(text, r'(?<!\S)(\p{L}[\p{L}&&\P{Lu}]*+)[.,;:?!]?(?!\S)', 1)"
)

_COUNT_EXPRESSIONS = {
    "n_words": f"size({_WORDS_SQL})",
    "word_chars": f"length(regexp_replace(text, r'[{WHITESPACE_CHARS}]+', ''))",
    "n_letters": _char_count_sql(r"\p{L}\p{M}"),
    "n_capitals": _char_count_sql(r"\p{Lu}"),
    "n_symbols": _char_count_sql("#*$%&|<>"),
    "n_lines": f"size({_LINES_SQL})",
    "n_dup_lines": sql_let(
        "lines", _LINES_SQL, "size(lines) - size(array_distinct(lines))"
    ),
    "n_stutters": sql_let("words", _WORDS_SQL, _CONSECUTIVE_REPEATS_SQL),
    "n_prose_words": sql_let(
        "words", _PROSE_WORDS_SQL, f"size(words) - {_CONSECUTIVE_REPEATS_SQL}"
    ),
    "n_prose_types": f"size(array_distinct({_PROSE_WORDS_SQL}))",
    "n_sentence_breaks": r"regexp_count(text, r'[.?!]\s+\p{Lu}\p{Ll}*+,? \p{Ll}')",
    "n_repeat_words": sql_let("words", _WORDS_SQL, _repeated_word_count_sql(5)),
}
MEASURES = {name: f"bigint({sql})" for name, sql in _COUNT_EXPRESSIONS.items()}


def reuse_word_arrays(sql: str) -> str:
    """Rewrite an expression over several ``MEASURES`` to extract each word array only once."""
    for name, words_sql in [
        ("all_words", _WORDS_SQL),
        ("prose_words", _PROSE_WORDS_SQL),
    ]:
        if sql.count(words_sql) > 1:
            sql = sql_let(name, words_sql, sql.replace(words_sql, name))
    return sql
