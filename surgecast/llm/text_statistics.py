"""Counts that describe a text, computed within its row by built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgecast.llm.columns import WHITE_SPACE, let

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"


def _repeated_starts(windows: Column) -> Column:
    """The ascending places of all windows that occur twice or more."""

    def equals_a_neighbour(ordered: Column) -> Column:
        def test(entry: Column, place: Column) -> Column:
            return entry.window.isin(
                F.get(ordered, place - 1).window, F.get(ordered, place + 1).window
            )

        return F.filter(ordered, test)

    placed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.sort_array(let(F.sort_array(placed), equals_a_neighbour).start)


def _count_covered_words(starts: Column) -> Column:
    """Each window adds its words up to the start of the next one."""
    added = F.transform(
        starts,
        lambda start, place: F.least(
            F.get(starts, place + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(added, F.lit(0), lambda total, count: total + count)


def _count_repeated_words(words: Column) -> Column:
    def window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + step) for step in range(REPEAT_WINDOW))
        )

    def count(windows: Column) -> Column:
        # Most texts repeat no window, which a hash set shows without sorting.
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            let(_repeated_starts(windows), _count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(F.transform(starts, window), count)
    ).otherwise(0)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(lines, lambda worded: F.size(worded) - F.size(F.array_distinct(worded)))


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text that is not null. Words are runs without ASCII white space.

    ``word_chars`` counts code points in words, ``n_dup_lines`` the lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in any five-word window that the text has twice.
    """

    def counts(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), ""), counts)


def text_features(counts: Column) -> dict[str, Column]:
    """What rules may test: mostly shares, which mean the same for short and long texts. None is ever null."""
    words, chars = (
        F.greatest(counts[name], F.lit(1)) for name in ("n_words", "word_chars")
    )
    return {
        "words": counts.n_words.cast("double"),
        "mean_word_length": counts.word_chars / words,
        "symbols_per_word": counts.n_symbols / words,
        "dup_lines_per_word": counts.n_dup_lines / words,
        "repeat_word_share": counts.n_repeat_words / words,
        "distinct_word_share": counts.n_distinct_words / words,
        "capital_share": counts.n_capitals / chars,
    }
