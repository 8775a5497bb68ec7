"""Quality rules for documents, and verdicts on the hosts they come from. Built-in functions only."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.llm.columns import (
    WORD_PATTERN,
    doc_id,
    indexes,
    let,
    or_empty,
    extract_words,
)
from bidloom.llm.storage import settle
from bidloom.operators.joins import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"


class QualityRules(NamedTuple):
    """The limits of a good document, of which the first two are the base rules, and the limit of a good host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    min_word_length: float = 2.0
    max_word_length: float = 15.0
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """How failure rates vary among hosts. ``spread`` is ``1 / (alpha + beta + 1)``: 0 if all hosts are alike."""

    mean: float
    spread: float

    def posterior_mean(self, failures: Column, documents: Column) -> Column:
        """``(alpha + failures) / (alpha + beta + documents)``, in a form that also holds at a spread of 0 or 1."""
        trust = documents * self.spread / (1 + (documents - 1) * self.spread)
        return self.mean + trust * (failures / documents - self.mean)


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per document with its measures, the rules it fails, its host's verdict and ``kept``.

    A document is kept if it fails no rule and its host is not blocked. The ``host`` column holds names or URLs.
    A document with a null host is judged by its own text alone. A null or empty text has no words, and so fails.
    Repeated rows each count towards their host and get the same verdict.
    """
    measured = docs.select(
        *_document_key(host),
        _host_name(host).alias("host"),
        _quality_metrics(or_empty()).alias("measures")
    )
    measured = settle(
        measured.select("doc_id", "version", "host", "measures.*"), "measures"
    )
    failures = _failure_conditions(rules)
    judged = measured.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repeated_words"],
            "failed_rules": F.array_compact(
                F.array(*(F.when(failed, name) for name, failed in failures.items()))
            ),
        }
    )
    judged = lookup_join(
        judged, evaluate_hosts(judged, rules.max_host_failure_rate), "host", "left"
    )
    blocked = F.coalesce("host_blocked", F.lit(False))
    return judged.withColumns(
        {"host_blocked": blocked, "kept": (F.size("failed_rules") == 0) & ~blocked}
    )


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns."""
    rejected = (
        evaluate_documents(docs, host, rules)
        .where(~F.col("kept"))
        .select("doc_id", "version")
        .distinct()
    )
    rows = docs.select(*_document_key(host), F.struct("*").alias("row"))
    return lookup_join(
        rows, rejected, ["doc_id", "version"], "left_anti", nulls_match=True
    ).select("row.*")


def evaluate_hosts(judged: DataFrame, max_failure_rate: float) -> DataFrame:
    """``(host, host_failure_rate, host_blocked)`` from documents with a ``host`` and ``failed_rules``.

    The rate is shrunk towards that of the corpus, so a few bad pages don't condemn a small host. A host is
    blocked if its rate is over both the limit and the rate of the corpus.
    """
    counts = [
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    ]
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(*counts)
    prior = fit_prior(hosts)
    rate = prior.posterior_mean(F.col("failures"), F.col("documents"))
    blocked = rate > max(max_failure_rate, prior.mean)
    return hosts.select(
        "host", rate.alias("host_failure_rate"), blocked.alias("host_blocked")
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to every host's ``failures`` of ``documents`` by moments (Kleinman, 1973)."""
    count, documents, failures, squared_sizes, squared_failures = hosts.agg(
        F.count("*"),
        F.sum("documents"),
        F.sum("failures"),
        F.sum(F.pow("documents", 2)),
        F.sum(F.pow("failures", 2) / F.col("documents")),
    ).first()
    mean = failures / documents if count else 0.0
    if count < 2 or count == documents or mean in (0, 1):
        return BetaPrior(mean, 0.0)
    chi_squared = (squared_failures - documents * mean**2) / (mean * (1 - mean))
    spread = (chi_squared - (count - 1)) / (
        documents - squared_sizes / documents - (count - 1)
    )
    return BetaPrior(mean, min(max(spread, 0.0), 1.0))


def _document_key(host: str) -> list[Column]:
    """Tells apart rows that share an id but may be judged differently."""
    return [doc_id(), F.xxhash64(or_empty(), _host_name(host)).alias("version")]


def _host_name(column: str) -> Column:
    value = F.col(column).cast("string")
    return F.regexp_replace(
        F.lower(F.coalesce(F.try_parse_url(value, F.lit("HOST")), value)), r"^www\.", ""
    )


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    words = F.col("n_words")
    chars = F.col("word_chars")
    return {
        "too_short": words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * words,
        "repeated_lines": F.col("n_dup_lines")
        > rules.max_dup_line_share * F.col("n_lines"),
        "word_length": ~chars.between(
            rules.min_word_length * words, rules.max_word_length * words
        ),
    }


def _quality_metrics(text: Column) -> Column:
    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(worded_lines, lambda lines: measure(words, lines)),
    )


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window that occurs twice. Sorting the windows, each with its place, makes twins meet."""

    def covered(entries: Column, windows: Column) -> Column:
        def has_twin(_: Column, at: Column) -> Column:
            return (windows[at] == F.get(windows, at - 1)) | (
                windows[at] == F.get(windows, at + 1)
            )

        starts = F.transform(
            F.filter(entries, has_twin),
            lambda entry: F.substring_index(entry, " ", -1).cast("int"),
        )
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(starts, lambda at: F.sequence(at, at + width - 1))
                )
            )
        )

    def without_places(entries: Column) -> Column:
        return F.transform(entries, lambda entry: F.substring_index(entry, " ", width))

    def entry_at(at: Column) -> Column:
        return F.concat_ws(
            " ", *(words[at + step] for step in range(width)), at.cast("string")
        )

    ordered = F.sort_array(F.transform(indexes(F.size(words) - width + 1), entry_at))
    return let(
        ordered,
        lambda entries: let(
            without_places(entries), lambda windows: covered(entries, windows)
        ),
    )
