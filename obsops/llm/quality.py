"""Quality rules: fixed limits first, then robust outliers among similar documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.common import SPACE, WORD, let, read_documents, staged

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 0.5          # share of words in repeated three-word windows
FEATURES = ("x0", "x1", "x2", "x3")
FLOOR = (0.05, 0.03, 0.05, 0.06)    # least standard deviation of each feature
CORE = 0.5                  # share of a group that mean and covariance come from
CONSISTENT = 2.11           # scales the core's covariance to that of normal data
EVEN = 50                   # documents at which a source's estimates weigh as much as its language's
CUTOFF = 40.0               # squared distance that one in 20 million normal documents exceeds
STARTS = 3
ROUNDS = 4
_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one number, part of its hash above its position, so
    that sorting numbers brings equal windows together.  The few found so are
    compared again by their whole hashes.
    """
    long = lambda x: F.lit(x).cast("long")

    def window(h: Column, i: Column) -> Column:
        return F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))

    def coded(h: Column, mask: Column) -> Column:
        return F.sort_array(F.transform(h, lambda x, i: window(h, i).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

    def likely(coded: Column, h: Column, mask: Column) -> Column:
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y).between(0, mask), F.lit(False))
        hit = F.filter(coded, lambda x, i: same(x, F.get(coded, i + 1)) | same(x, F.get(coded, i - 1)))
        return F.sort_array(F.transform(F.transform(hit, lambda x: x.bitwiseAND(mask).cast("int")),
                                        lambda i: F.struct(window(h, i).alias("hash"), i.cast("long").alias("at"))))

    def count(found: Column) -> Column:
        same = lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False))
        sure = F.filter(found, lambda x, i: same(x, F.get(found, i + 1)) | same(x, F.get(found, i - 1)))
        return F.aggregate(
            F.sort_array(F.transform(sure, lambda x: x["at"])), F.struct(long(0).alias("n"), long(-3).alias("last")),
            lambda acc, p: F.struct((acc["n"] + F.least(long(3), p - acc["last"])).alias("n"), p.alias("last")),
            lambda acc: acc["n"])

    # The last two positions start no window; their hashes of fewer words match nothing.
    mask = F.call_function("shiftleft", long(1), F.ceil(F.log2(F.size(words) + 1)).cast("int")) - 1
    return let(mask, lambda m: let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(
        coded(h, m), lambda c: let(likely(c, h, m), count))))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with the counts that the rules use, over whole texts.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words``; null texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang"), F.col("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words, _repeated_words).alias("n_repeat_words"))


def _features() -> list[Column]:
    """Log word length, and roots or shares of symbols, repeated lines and repeated words."""
    words = F.greatest(F.lit(1), F.col("n_words"))
    return [F.log(F.greatest(F.lit(1), F.col("word_chars")) / words),
            F.sqrt(F.col("n_symbols") / F.greatest(F.lit(1), F.col("word_chars"))),
            F.col("n_dup_lines") / words, F.col("n_repeat_words") / words]


def _with_roots(est: DataFrame) -> DataFrame:
    """Add the triangular root (r) of the covariance (c) in each row."""
    for i, j in _PAIRS:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
        est = est.withColumn(f"r{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"r{j}{j}"))
    return est


def _estimates(rows: DataFrame) -> DataFrame:
    """Mean (m), covariance (c), its root (r) and log determinant of each group and start."""
    covariance = {(i, j): F.covar_pop(FEATURES[i], FEATURES[j]) * CONSISTENT + (FLOOR[i] ** 2 if i == j else 0.0)
                  for i, j in _PAIRS}
    est = _with_roots(rows.groupBy("same", "start").agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[c.alias(f"c{i}{j}") for (i, j), c in covariance.items()]))
    return staged(est.withColumn("spread", sum(F.log(f"r{i}{i}") for i in range(len(FEATURES)))), "estimates")


def _distance() -> Column:
    """Squared Mahalanobis distance of the features from the joined estimates."""
    solved: list[Column] = []
    for i, x in enumerate(FEATURES):
        y = F.col(x) - F.col(f"m{i}")
        for k in range(i):
            y = y - F.col(f"r{i}{k}") * solved[k]
        solved.append(y / F.col(f"r{i}{i}"))
    return sum(y * y for y in solved)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimates for each ``same`` group.

    ``rows`` has ``same``, ``pick`` (a number that chooses starting halves)
    and the features.  From several starts, the half of a group closest to its
    current mean is taken, and mean and covariance computed anew, for a few
    rounds; the start with the smallest determinant wins.  Outliers that make
    up less than half of a group thus don't enter its estimates.
    All sums are combined before they are shuffled, so a group may be of any
    size, and what rows are compared with is stored first, so that Spark knows
    how small it is and doesn't shuffle the rows.  The floors keep the
    covariance of constant features usable.  ``n`` counts a group's rows.
    """
    rows = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(STARTS - 1))))
    centre = staged(rows.filter("start = 0").groupBy("same").agg(
        F.count("*").alias("n"), *[F.percentile_approx(x, 0.5).alias(f"p{i}") for i, x in enumerate(FEATURES)]), "centres")
    off = sum(((F.col(x) - F.col(f"p{i}")) / FLOOR[i]) ** 2 for i, x in enumerate(FEATURES))
    near = rows.filter("start = 0").join(centre, "same").withColumn("off", off)
    half = staged(near.groupBy("same").agg(F.percentile_approx("off", 0.5).alias("half")), "halves")
    first = near.join(half, "same").filter("off <= half").select(rows.columns)
    drawn = rows.filter("start > 0").filter(F.xxhash64("pick", "start") > 0)
    found = _estimates(first.union(drawn))
    for _ in range(ROUNDS):
        far = rows.join(found, ["same", "start"]).select(*rows.columns, _distance().alias("d2"))
        core = staged(far.groupBy("same", "start").agg(F.percentile_approx("d2", CORE).alias("limit")), "limits")
        found = _estimates(far.join(core, ["same", "start"]).filter("d2 <= limit"))
    best = F.min_by(F.struct(*[c for c in found.columns if c != "same"]), F.struct("spread", "start"))
    return found.groupBy("same").agg(best.alias("best")).select("same", "best.*").join(centre.select("same", "n"), "same")


def _matching(rows: DataFrame, groups: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys in which null equals null."""
    right = groups.withColumnsRenamed({k: f"g_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"g_{k}")) for k in keys]
    return rows.join(right, on, how)


def blended_estimates(good: DataFrame) -> DataFrame:
    """Estimates for each ``lang`` and ``source``, drawn towards those of the language.

    A source of ``n`` documents weighs ``n**2 / (n**2 + EVEN**2)``: a few
    documents are judged by their language, many by themselves, and one more
    changes little.
    """
    rows = good.withColumn("pick", F.xxhash64("doc_id"))
    same = lambda source, whole: F.struct("lang", source.alias("source"), F.lit(whole).alias("whole")).alias("same")
    found = staged(robust_estimates(
        rows.select(same(F.col("source"), False), "pick", *FEATURES).union(
            rows.select(same(F.lit(None).cast(good.schema["source"].dataType), True), "pick", *FEATURES))), "groups")
    parts = [f"m{i}" for i in range(len(FEATURES))] + [f"c{i}{j}" for i, j in _PAIRS]
    languages = found.filter("same.whole").select("same.lang", *[F.col(x).alias(f"lang_{x}") for x in parts])
    own = F.col("n") * F.col("n") / (F.col("n") * F.col("n") + EVEN ** 2)
    both = _matching(found.filter("not same.whole").select("same.lang", "same.source", "n", *parts), languages, ["lang"], "inner")
    return staged(_with_roots(both.select(
        "lang", "source", *[(own * F.col(x) + (1 - own) * F.col(f"lang_{x}")).alias(x) for x in parts])), "blended")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document, from whole texts.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  The others are compared with the documents of their
    language and source (null is a value of its own), and the fewer these are,
    the more with their whole language: ``distance`` is their squared robust
    Mahalanobis distance, and ``kept`` is false beyond ``CUTOFF``.  The only
    document of a language is its own centre and stays.  Null and empty texts
    have no words and fail.  Repeated rows are judged alike;
    other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = staged(text_statistics(docs).withColumn("base_failed", failed)
                    .withColumns(dict(zip(FEATURES, _features()))), "text-statistics")
    groups = blended_estimates(counts.filter("not base_failed"))
    return _matching(counts, groups, ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(_distance() <= CUTOFF, F.lit(True))).alias("kept"),
        _distance().alias("distance"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_documents(spark, data_dir))
