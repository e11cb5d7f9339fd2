"""Quality rules: measures of length, symbols, stop words and lines held against a table of bounds.

``judged`` compiles a table of rules into plain column expressions, so any number of rules is one
projection over the texts, without user functions and without a shuffle. Every text is judged
by itself, as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcdc.llm.tables import SPACES, free_name

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from had has have he her his in is it not of on or that the their they this "
    "to was were which will with you "
    "au avec ce dans de des du elle en est et il la le les ne pas pour qui que sur un une "
    "auch auf das dem den der die ein eine es für ich im ist mit nicht sich sie und von zu "
    "al como con del el las lo los mi más no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies between ``least`` and ``most`` (either may be open)."""

    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, value: Column) -> Column:
        return reduce(
            Column.__or__,
            ([value < self.least] if self.least is not None else []) + ([value > self.most] if self.most is not None else []),
            F.lit(False),
        )


#: What breaks one of these is too short or too repetitive to be judged further.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_percent", most=50))

#: The further rules. Prose, lists and tables in any of the languages above meet them.
RULES = (
    Rule("word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.5),
    Rule("marks_per_word", most=0.5),
    Rule("stop_word_share", least=0.02),
    Rule("capital_share", most=0.5),
    Rule("dup_line_share", most=0.5),
)


def _ratio(part: Column, whole: Column, factor: int = 1) -> Column:
    return F.when(whole > 0, F.lit(factor) * part / whole).otherwise(F.lit(0.0))


def _repeated_words(words: Column, size: int) -> Column:
    """How many words lie in runs of ``size`` words that stand twice or more in the text.

    The runs are sorted with their positions, so that equal ones are neighbours.
    """
    starts = F.sequence(F.lit(0), F.size(words) - size)

    def run(i: Column) -> Column:
        return F.concat_ws(" ", *[F.get(words, i + k) for k in range(size)])

    runs = F.sort_array(F.transform(starts, lambda i: F.struct(run(i).alias("run"), i.alias("at"))))

    def covered(runs: Column) -> Column:
        following = F.slice(runs, 2, F.size(runs))
        pairs = F.zip_with(runs, following, lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
        at = F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.sequence(i, i + (size - 1))))))

    # As the variable of a lambda function the sorted runs are built once, not at each use.
    return F.when(F.size(words) > size, F.transform(F.array(runs), covered)[0]).otherwise(0)


def _counts(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_marks": F.length(text) - F.length(F.translate(text, "!?", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words, 3),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }


def _shares(n: dict[str, Column]) -> dict[str, Column]:
    return {
        "repeat_percent": _ratio(n["n_repeat_words"], n["n_words"], 100),
        "word_length": _ratio(n["word_chars"], n["n_words"]),
        "symbols_per_word": _ratio(n["n_symbols"], n["n_words"]),
        "marks_per_word": _ratio(n["n_marks"], n["n_words"]),
        "stop_word_share": _ratio(n["n_stop_words"], n["n_words"]),
        "capital_share": _ratio(n["n_capitals"], n["n_letters"]),
        "dup_line_share": _ratio(n["n_dup_lines"], n["n_lines"]),
    }


def judged(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``measures``, ``broken_rules`` and ``kept``; columns called so are replaced.

    ``measures`` is a struct of counts and ratios of the whole text, ``broken_rules`` lists the
    measures that are out of bounds, and ``kept`` is true if there are none. Words are runs of characters
    other than white space, lines those with a word. A duplicate line equals an earlier one;
    repeated words lie in runs of three that the text holds twice or more. A ratio without anything
    to divide by is 0. A NULL text counts as empty: it has no words, and a least length drops it.
    """
    text, words, lines = (free_name(docs, x) for x in ("whole_text", "text_words", "text_lines"))
    cut = docs.withColumn(text, F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).withColumns({
        words: F.array_remove(F.split(text, f"[{SPACES}]+"), ""),
        lines: F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]")),
    })
    counts = _counts(F.col(text), F.col(words), F.col(lines))
    names = {x: free_name(docs, x) for x in counts}
    counted = cut.select(*[f"`{c}`" for c in docs.columns], *[c.cast("long").alias(names[x]) for x, c in counts.items()])
    found = {x: F.col(names[x]) for x in counts}
    found |= _shares(found)
    broken = [(r.measure, r.broken(found[r.measure])) for r in rules]
    new = {
        "measures": F.struct(*[c.alias(x) for x, c in found.items()]),
        "broken_rules": F.array_compact(F.array(*[F.when(is_broken, F.lit(x)) for x, is_broken in broken])),
        "kept": ~reduce(Column.__or__, (is_broken for _, is_broken in broken), F.lit(False)),
    }
    old = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    return counted.select(*old, *[c.alias(x) for x, c in new.items()])


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdicts of every document, as one projection over the table.

    ``base_failed`` marks documents of less than 50 words or with most words in repeated runs; ``kept``
    those that meet every rule.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = [r.measure for r in BASE_RULES]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged(docs).select(
        "doc_id",
        *[F.col(f"measures.{x}") for x in counts],
        F.arrays_overlap("broken_rules", F.array(*map(F.lit, base))).alias("base_failed"),
        "kept",
        "broken_rules",
    )
