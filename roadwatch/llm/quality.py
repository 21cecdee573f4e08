"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one failure bit per rule, so that a policy (a versioned set
of rules) is applied later with one bitwise comparison, and the effect of
each rule in a policy is counted from the stored bits without reading a text
again.

Only built-in column expressions are used, and no row leaves its task before
the bits are counted: the ledger needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.text import nested, whole_text, words

# Words in a window of the repetition measure.
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A rule a document can fail: SQL over the measurements, with its own bit.

    Bits are part of stored ledgers: a new rule takes a new bit, and the bit
    of a dropped rule is not used again.
    """

    bit: int
    name: str
    failed: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    # A short text may well repeat a line or two.
    Rule(2, "duplicate_lines", "n_dup_lines > 3 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "symbols", "10 * n_symbols > n_words"),
    Rule(4, "word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(5, "upper_case", "2 * n_upper > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A version of a policy: the names of the rules that reject a document."""

    name: str
    version: int
    rules: tuple[str, ...]


BASE_POLICY = Policy("base", 1, ("few_words", "repeated_windows"))
WEB_POLICY = Policy("web", 1, tuple(r.name for r in RULES))


def policy_mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the policy's rules."""
    bits = {r.name: 1 << r.bit for r in rules}
    unknown = set(policy.rules) - set(bits)
    if unknown:
        raise ValueError(f"policy {policy.name} names unknown rules: {sorted(unknown)}")
    return sum(bits[name] for name in set(policy.rules))


def passes(policy: Policy, failures: Column | str = "failures", rules: tuple[Rule, ...] = RULES) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    bits = F.col(failures) if isinstance(failures, str) else failures
    return bits.bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    """Rows as ``row`` with the measurements of their text.

    The steps are separate projections on purpose.  Each array is named at
    least twice in the step after it, which keeps Spark from copying its
    computation into a lambda, where it would run once per element.
    """
    text = F.col("text")
    step = nested(docs, whole_text(F.col(f"`{text_col}`")).alias("text"))
    step = step.select("row", "text", words(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    letters = F.array_join("words", "")
    step = step.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(letters).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    kept = [c for c in step.columns if c != "hashes"]
    # One hash per window of words, in order of the windows: of four words, then of two fours.
    fours = F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in (1, 2, 3)]))
    step = step.select(*kept, fours.alias("fours"))
    eights = F.transform("fours", lambda h, i: F.xxhash64(h, F.get("fours", i + WINDOW // 2)))
    windows = F.slice(eights, F.lit(1), F.greatest(F.size("fours") - (WINDOW - 1), F.lit(0)))
    step = step.select(*kept, windows.alias("windows"))
    # Windows in order of their hash, for the texts that repeat one: equal ones meet.
    by_hash = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    step = step.select(*kept, by_hash.alias("by_hash"))

    def repeated(x: Column, j: Column) -> Column:
        before, after = (F.get("by_hash", k)["h"] for k in (j - 1, j + 1))
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    step = step.select(*kept, F.array_sort(F.transform(F.filter("by_hash", repeated), lambda x: x["i"])).alias("starts"))
    # Each repeated window covers its words up to the start of the next one.
    covered = F.transform("starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    # Adding zero from a function that Spark must not copy keeps later filters
    # above the measurements; pushed down, they would copy them into the lambdas.
    zero = F.monotonically_increasing_id().bitwiseAND(F.lit(0).cast("long"))
    return step.select(*kept, (F.coalesce(total, F.lit(0).cast("long")) + zero).alias("n_repeat_words"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


def _with_failures(docs: DataFrame, text_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    bits = F.lit(0).cast("long")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(F.expr(rule.failed), F.lit(1 << rule.bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return _measured(docs, text_col).select("row", *MEASURES, bits.alias("failures"))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id, the measurements and the failure bits.

    Measurements: ``n_words``; ``word_chars`` (characters in words);
    ``n_symbols`` (characters of ``#*$%&|<>``); ``n_upper`` (upper-case
    letters); ``n_lines`` (lines with a word); ``n_dup_lines`` (those equal
    to an earlier one); ``n_repeat_words`` (words inside 8-word windows that
    occur twice or more in the text).

    A null or empty text counts as a text without words and fails
    ``few_words``.  Repeated rows and null ids each keep their own row, an
    empty table gives an empty ledger, and other columns are ignored.
    """
    ledger = _with_failures(docs, text_col, rules)
    return ledger.select(F.col("row")[id_col].alias(id_col), *MEASURES, "failures")


def keep_passing(docs: DataFrame, policy: Policy = WEB_POLICY, text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that fail none of the policy's rules, with all their columns."""
    return _with_failures(docs, text_col, rules).where(passes(policy, rules=rules)).select("row.*")


def rule_ablation(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy does, from the stored bits alone.

    Columns: ``rule``; ``rejected`` (documents that fail it); ``rejected_alone``
    (documents that would be kept without it).  The ledger is first summed by
    failure pattern in every task, so at most ``2 ** rules`` rows are shuffled
    from each.  An empty ledger gives no rows.
    """
    mask = F.lit(policy_mask(policy, rules)).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    listed = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
                       for r in rules if r.name in policy.rules])
    each = patterns.select("failed", "n", F.inline(listed))
    zero = F.lit(0).cast("long")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(zero)).alias("rejected"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(zero)).alias("rejected_alone"),
    )
