"""ROUGE F1 (Lin 2004) as Spark jobs over a table of prediction/reference pairs.

Tokens are built in the JVM (lower-case, then runs of ``[a-z0-9]``). ROUGE-N hits are the
clipped n-gram overlap, computed per row by sorting both gram lists together and walking the
runs once -- no shuffle, no Python. ROUGE-L and ROUGE-Lsum need a longest common subsequence;
those run in one Arrow-batched pandas UDF over the token arrays. With ``h`` hits and ``p``,
``r`` prediction and reference units, F1 = 2h / (p + r), and 0 when h = 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infereval.functions.lcs import lcs_length, summary_lcs_hits
from infereval.functions.text import ROUGE_TOKEN_PATTERN, ngrams, rouge_tokens, split_lines
from infereval.session import cut_lineage, shuffle_partitions

ROUGE_TYPES = ("rouge1", "rouge2", "rougeL", "rougeLsum")


# ---------------------------------------------------------------- tokenizers


class RougeTokenizer:
    """The default ROUGE tokens, optionally Porter-stemmed (tokens longer than three letters)."""

    #: Its tokens are runs of ``[a-z0-9]``, so a space can join them into n-gram strings.
    gram_joiner = " "

    #: Line breaks always separate tokens, so the whole text's tokens are its lines' tokens
    #: in order, and one list of line tokens serves ROUGE-N, ROUGE-L and ROUGE-Lsum.
    lines_give_tokens = True

    def __init__(self, stem: bool = False):
        self.stem = stem

    def python_lines(self, text: str | None) -> list[list[str]]:
        """The same line tokens in plain Python, for passes that already run in Python:
        lower-case, split on ``\n``, take ``[a-z0-9]`` runs; lines without tokens are kept
        empty, which changes no count."""
        import re

        if text is None:
            return []
        lines = [re.findall(ROUGE_TOKEN_PATTERN, line) for line in text.lower().split("\n") if line]
        if self.stem:
            from infereval.functions.porter import stem_tokens

            lines = [stem_tokens(x) for x in lines]
        return lines

    def tokens(self, text: Column) -> Column:
        toks = rouge_tokens(text)
        return _stem_tokens_udf()(toks) if self.stem else toks

    def line_tokens(self, text: Column) -> Column:
        lines = F.transform(split_lines(text), lambda s: rouge_tokens(s))
        return _stem_lines_udf()(lines) if self.stem else lines


class ColumnTokenizer:
    """A caller-supplied tokenizer written as a ``Column -> array<string>`` expression.

    It replaces lower-casing, tokenizing and stemming entirely; for ROUGE-Lsum it is applied
    to each line. Pass ``lines_give_tokens=True`` when a line break always separates tokens
    (as for white-space splitting): the whole text's tokens are then the lines' tokens in
    order, and each text is tokenized once instead of twice.
    """

    def __init__(self, fn: Callable[[Column], Column], lines_give_tokens: bool = False):
        self.fn = fn
        self.lines_give_tokens = lines_give_tokens

    def tokens(self, text: Column) -> Column:
        return F.coalesce(self.fn(F.coalesce(text, F.lit(""))), F.array().cast("array<string>"))

    def line_tokens(self, text: Column) -> Column:
        return F.transform(split_lines(text), lambda s: self.fn(s))


class PythonTokenizer:
    """A caller-supplied Python function ``str -> list[str]``, run in a pandas UDF."""

    def __init__(self, fn: Callable[[str], list[str]]):
        fn_ = fn

        def toks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for s in texts:
                yield s.map(lambda t: [] if t is None else list(fn_(t)))

        def lines(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for s in texts:
                yield s.map(
                    lambda t: [] if t is None else [list(fn_(x)) for x in t.split("\n") if x]
                )

        self._tokens = F.pandas_udf(toks, "array<string>")
        self._lines = F.pandas_udf(lines, "array<array<string>>")

    def tokens(self, text: Column) -> Column:
        return self._tokens(text)

    def line_tokens(self, text: Column) -> Column:
        return self._lines(text)


def _stem_tokens_udf():
    from infereval.functions.porter import stem_tokens

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield s.map(lambda toks: stem_tokens(list(toks)))

    return F.pandas_udf(run, "array<string>")


def _stem_lines_udf():
    from infereval.functions.porter import stem_tokens

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield s.map(lambda lines: [stem_tokens(list(x)) for x in lines])

    return F.pandas_udf(run, "array<array<string>>")


# ---------------------------------------------------------------- per-row scores


def clipped_overlap(a: Column, b: Column, elem_type: str) -> Column:
    """Sum over distinct elements of min(count in a, count in b), in one sorted pass."""
    tagged = F.sort_array(
        F.concat(
            F.transform(a, lambda x: F.struct(x.alias("g"), F.lit(0).alias("t"))),
            F.transform(b, lambda x: F.struct(x.alias("g"), F.lit(1).alias("t"))),
        )
    )
    start = F.struct(
        F.lit(None).cast(elem_type).alias("g"),
        F.lit(0).alias("cp"),
        F.lit(0).alias("cr"),
        F.lit(0).alias("h"),
    )

    def step(acc: Column, x: Column) -> Column:
        same = acc["g"].eqNullSafe(x["g"])
        return F.when(
            same,
            F.struct(
                acc["g"].alias("g"),
                (acc["cp"] + 1 - x["t"]).alias("cp"),
                (acc["cr"] + x["t"]).alias("cr"),
                acc["h"].alias("h"),
            ),
        ).otherwise(
            F.struct(
                x["g"].alias("g"),
                (1 - x["t"]).alias("cp"),
                x["t"].alias("cr"),
                (acc["h"] + F.least(acc["cp"], acc["cr"])).alias("h"),
            )
        )

    return F.aggregate(tagged, start, step, lambda acc: acc["h"] + F.least(acc["cp"], acc["cr"]))


def f1(hits: Column, p: Column, r: Column) -> Column:
    """2h / (p + r), and 0 when there are no hits."""
    return F.when(hits > 0, (2.0 * hits) / (p + r)).otherwise(F.lit(0.0)).cast("double")


def _python_scores_udf(ns: Sequence[int], with_l: bool, with_lsum: bool, from_lines: bool, lines_of=None):
    """One Arrow-batched pass giving, per row, the token counts, the LCS hits of ROUGE-L and
    ROUGE-Lsum, and the clipped n-gram hits for every ``n`` in ``ns``. With ``lines_of`` the
    pass receives the raw texts and tokenizes them itself."""
    from infereval.functions.lcs import ngram_hits

    fields = ["tp int", "tr int", "sp int", "sr int", "l int", "s int"] + [f"h{n} int" for n in ns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = {k.split()[0]: [] for k in fields}
            if lines_of is not None:
                pls = [lines_of(t) for t in b["p"]]
                rls = [lines_of(t) for t in b["r"]]
                pts = [[t for line in x for t in line] for x in pls]
                rts = [[t for line in x for t in line] for x in rls]
            elif from_lines:
                pls, rls = b["pl"], b["rl"]
                pts = [[t for line in x for t in line] for x in pls]
                rts = [[t for line in x for t in line] for x in rls]
            else:
                pts, rts = b["pt"], b["rt"]
                pls, rls = (b["pl"], b["rl"]) if with_lsum else ([None] * len(b), [None] * len(b))
            for pt, rt, pl, rl in zip(pts, rts, pls, rls):
                pt, rt = list(pt), list(rt)
                out["tp"].append(len(pt))
                out["tr"].append(len(rt))
                out["l"].append(lcs_length(pt, rt) if with_l else 0)
                out["s"].append(summary_lcs_hits(rl, pl) if with_lsum else 0)
                out["sp"].append(sum(len(x) for x in pl) if with_lsum else 0)
                out["sr"].append(sum(len(x) for x in rl) if with_lsum else 0)
                for n in ns:
                    out[f"h{n}"].append(ngram_hits(pt, rt, n))
            yield pd.DataFrame(out)

    return F.pandas_udf(run, ", ".join(fields)).asNondeterministic()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows for a Python-heavy stage over a fixed number of partitions.

    The count is explicit (at least one partition per core and ``spark.sql.shuffle.partitions``),
    so adaptive execution cannot merge partitions that are small in bytes but costly to score.
    A later group or de-duplication on ``keys`` reuses this partitioning without another shuffle.
    """
    spark = df.sparkSession
    want = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return df.repartition(want, *keys)


def _ngram_order(t: str) -> int | None:
    if t.startswith("rouge") and t[5:].isdigit():
        n = int(t[5:])
        if n < 1:
            raise ValueError(f"ROUGE-N needs n >= 1, got {t}")
        return n
    return None


def rouge_scores(
    pairs: DataFrame,
    types: Sequence[str] = ROUGE_TYPES,
    tokenizer=None,
    prediction: str = "prediction",
    reference: str = "reference",
) -> DataFrame:
    """Add one F1 column per requested type (``rouge<N>``, ``rougeL``, ``rougeLsum``).

    Tokens are always built as column expressions. When only ROUGE-N is asked for, the
    clipped overlap is computed in the JVM too. ROUGE-L and ROUGE-Lsum need one Python pass
    for the LCS; when it runs, the n-gram overlaps are counted in that same pass, so each
    row crosses to Python once.
    """
    tok = tokenizer or RougeTokenizer()
    types = list(types)
    for t in types:
        if t not in ("rougeL", "rougeLsum") and _ngram_order(t) is None:
            raise ValueError(f"unknown ROUGE type {t!r}")
    need_l, need_s = "rougeL" in types, "rougeLsum" in types
    if need_l or need_s:
        return _scores_in_python(pairs, types, tok, prediction, reference, need_l, need_s)
    df = pairs.withColumn("_pt", tok.tokens(F.col(prediction))).withColumn(
        "_rt", tok.tokens(F.col(reference))
    )
    for t in types:
        n = _ngram_order(t)
        joiner = getattr(tok, "gram_joiner", None)
        gp, gr = ngrams(F.col("_pt"), n, joiner), ngrams(F.col("_rt"), n, joiner)
        elem = "string" if n == 1 or joiner is not None else "array<string>"
        # Hits and sizes get their own columns so each is computed once per row.
        df = df.withColumn(f"_h{t}", F.struct(
            clipped_overlap(gp, gr, elem).alias("h"), F.size(gp).alias("p"), F.size(gr).alias("r")
        ))
        df = df.withColumn(t, f1(F.col(f"_h{t}.h"), F.col(f"_h{t}.p"), F.col(f"_h{t}.r"))).drop(f"_h{t}")
    return df.drop("_pt", "_rt")


def _scores_in_python(pairs, types, tok, prediction, reference, need_l, need_s) -> DataFrame:
    ns = sorted({n for n in map(_ngram_order, types) if n is not None})
    from_lines = getattr(tok, "lines_give_tokens", False)
    lines_of = getattr(tok, "python_lines", None) if from_lines else None
    if lines_of is not None:
        args = [F.col(prediction).alias("p"), F.col(reference).alias("r")]
    elif from_lines:
        args = [tok.line_tokens(F.col(prediction)).alias("pl"), tok.line_tokens(F.col(reference)).alias("rl")]
    else:
        args = [tok.tokens(F.col(prediction)).alias("pt"), tok.tokens(F.col(reference)).alias("rt")]
        if need_s:
            args += [tok.line_tokens(F.col(prediction)).alias("pl"), tok.line_tokens(F.col(reference)).alias("rl")]
    udf = _python_scores_udf(ns, need_l, need_s, from_lines, lines_of)
    df = pairs.withColumn("_py", udf(F.struct(*args)))
    for t in types:
        if t == "rougeL":
            score = f1(F.col("_py.l"), F.col("_py.tp"), F.col("_py.tr"))
        elif t == "rougeLsum":
            score = f1(F.col("_py.s"), F.col("_py.sp"), F.col("_py.sr"))
        else:
            n = _ngram_order(t)
            p = F.greatest(F.col("_py.tp") - (n - 1), F.lit(0))
            r = F.greatest(F.col("_py.tr") - (n - 1), F.lit(0))
            score = f1(F.col(f"_py.h{n}"), p, r)
        df = df.withColumn(t, score)
    return df.drop("_py")


def rouge_multi_ref(
    df: DataFrame,
    key: str,
    prediction: str,
    references: str,
    types: Sequence[str] = ROUGE_TYPES,
    tokenizer=None,
) -> DataFrame:
    """Best F1 over a list of references, chosen separately for each type.

    Rows with a null or empty reference list are left out.
    """
    pairs = df.select(key, prediction, F.explode(references).alias("_ref"))
    scored = rouge_scores(pairs, types, tokenizer, prediction=prediction, reference="_ref")
    return scored.groupBy(key).agg(*[F.max(t).alias(t) for t in types])


# ---------------------------------------------------------------- corpus scores


def corpus_mean(scores: DataFrame, by: str = "run_id", types: Sequence[str] = ROUGE_TYPES) -> DataFrame:
    """Plain mean of each type over each group, with the number of pairs."""
    return scores.groupBy(by).agg(
        F.count(F.lit(1)).alias("pairs"), *[F.avg(t).alias(t) for t in types]
    )


#: Parts that a group's distinct scores are dealt to, so that several tasks share a large group.
BOOTSTRAP_PARTS = 16

#: Drawn counts held at once inside one part.
_COUNTS_PER_CHUNK = 4_000_000

_SEED_MASK = (1 << 64) - 1


def _distinct_scores(scores: DataFrame, by: str, types: Sequence[str], seed: int) -> DataFrame:
    """How often each group has each score, as ``by, _type, _value, _rows``, dealt to parts ``_part``.

    Scores repeat (they are ratios of small numbers), so this table grows far slower than the rows,
    and resampling it is exact: rows with equal scores are interchangeable.
    """
    each = scores.select(by, F.explode(F.array(*[
        F.struct(F.lit(i).alias("_type"), F.col(t).cast("double").alias("_value")) for i, t in enumerate(types)
    ])).alias("_score")).select(by, "_score.*")
    counted = each.groupBy(by, "_type", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    return counted.select(
        "*", F.pmod(F.xxhash64("_value"), F.lit(BOOTSTRAP_PARTS)).cast("int").alias("_part"),
        F.xxhash64(F.lit(seed), F.col(by)).alias("_seed"),
    )


def _generator(rows: pd.DataFrame, *labels: int) -> np.random.Generator:
    return np.random.default_rng([int(rows["_seed"].iloc[0]) & _SEED_MASK, *labels])


def _part_row(by: str, rows: pd.DataFrame, sums: np.ndarray, drawn: np.ndarray, seen: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({
        by: rows[by].iloc[:1], "_part": rows["_part"].iloc[:1], "_sums": [sums.tobytes()],
        "_drawn": [drawn.tobytes()], "_seen": [seen.tobytes()],
    })


def _weighted(rows: pd.DataFrame, draw, resamples: int) -> np.ndarray:
    """Per resample: sum of the drawn scores, number drawn, and number drawn that are not null.

    ``draw(lo, hi, counts)`` gives how often each distinct score is drawn in resamples ``lo`` to ``hi``.
    """
    rows = rows.sort_values("_value", na_position="last")  # the shuffle's order must not matter
    values, counts = rows["_value"].to_numpy(), rows["_rows"].to_numpy()
    present = ~np.isnan(values)
    # One product adds up the drawn scores, the draws, and the draws of scores that are not null.
    columns = np.column_stack([np.where(present, values, 0.0), np.ones(len(values)), present])
    totals = np.zeros((resamples, 3))
    step = max(1, _COUNTS_PER_CHUNK // len(values))
    for lo in range(0, resamples, step):
        hi = min(lo + step, resamples)
        totals[lo:hi] = draw(lo, hi, counts).astype(np.float64) @ columns
    return totals.T


def _combine_parts(parts: DataFrame, by: str, types: Sequence[str], resamples: int) -> DataFrame:
    """Means per group and resample from its parts, added in a fixed order; null where nothing was drawn."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_part")
        sums, drawn, seen = (
            sum(np.frombuffer(part, dtype=kind).reshape(len(types), resamples) for part in rows[name])
            for name, kind in (("_sums", np.float64), ("_drawn", np.int64), ("_seen", np.int64))
        )
        out = {by: np.repeat(rows[by].iloc[:1].to_numpy(), resamples), "_b": np.arange(resamples, dtype=np.int32)}
        for i, t in enumerate(types):
            out[t] = pd.Series(sums[i] / np.maximum(seen[i], 1)).astype(object).where(seen[i] > 0, None)
        return pd.DataFrame(out | {"_draws": drawn[0]})

    kind = parts.schema[by].dataType.simpleString()
    columns = "".join(f"`{t}` double, " for t in types)
    return parts.groupBy(by).applyInPandas(run, f"`{by}` {kind}, _b int, {columns}_draws bigint")


def _part_schema(scores: DataFrame, by: str) -> str:
    return f"`{by}` {scores.schema[by].dataType.simpleString()}, _part int, _sums binary, _drawn binary, _seen binary"


def _check(resamples: int, types: Sequence[str]) -> list[str]:
    if resamples < 1:
        raise ValueError(f"resamples must be positive, got {resamples}")
    if not types:
        raise ValueError("at least one score column is needed")
    return list(types)


def bootstrap_means(
    scores: DataFrame, by: str = "run_id", types: Sequence[str] = ROUGE_TYPES, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """``(by, _b, <type>..., _draws)``: the mean of each type in each of ``resamples`` bootstrap
    resamples per group, and the number of rows drawn (always the group's row count n).

    A resample draws n rows uniformly with replacement. Rows of equal score are interchangeable, so
    how often each distinct score is drawn follows a multinomial distribution, which is drawn
    directly: the cost depends on the number of distinct scores, not of rows. Each type is resampled
    on its own; nulls are drawn, but not counted in the mean. Draws come from generators seeded by
    ``(seed, group)``, so neither partitioning nor the number of rows changes how they are made.
    """
    types = _check(resamples, types)
    counted = cut_lineage(_distinct_scores(scores, by, types, seed))  # read for sizes and for draws
    sizes = counted.groupBy(by, "_type", "_part").agg(F.sum("_rows").alias("_size")).groupBy(by).agg(
        F.collect_list(F.struct("_type", "_part", "_size")).alias("_sizes")
    ).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(BOOTSTRAP_PARTS - 1))))

    def run(rows: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({c: [] for c in (by, "_part", "_sums", "_drawn", "_seen")})
        part = int(rows["_part"].iloc[0])
        held = np.zeros((len(types), BOOTSTRAP_PARTS), dtype=np.int64)
        for size in sizes["_sizes"].iloc[0]:
            held[size["_type"], size["_part"]] = size["_size"]
        found = np.zeros((3, len(types), resamples))
        for i, mine in rows.groupby("_type"):
            # First all parts' shares of the n draws, the same in every part; then this part's own.
            n = held[i].sum()
            share = _generator(rows, 1, i).multinomial(n, held[i] / n, size=resamples)[:, part]
            rng = _generator(rows, 2, i, part)
            found[:, i] = _weighted(
                mine, lambda lo, hi, counts: rng.multinomial(share[lo:hi], counts / counts.sum()), resamples
            )
        return _part_row(by, rows, found[0], found[1].astype(np.int64), found[2].astype(np.int64))

    dealt = spread(counted, by, "_part").groupBy(by, "_part")
    parts = dealt.cogroup(sizes.groupBy(by, "_part")).applyInPandas(run, _part_schema(scores, by))
    return _combine_parts(parts, by, types, resamples)


def bootstrap_median(
    scores: DataFrame, by: str = "run_id", types: Sequence[str] = ROUGE_TYPES, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Median over ``resamples`` bootstrap means per group: the default corpus score.

    Resampling is exact: n draws with replacement per resample, see :func:`bootstrap_means`.
    :func:`poisson_bootstrap_median` is a cheaper approximation.
    """
    means = bootstrap_means(scores, by, types, resamples, seed)
    return means.groupBy(by).agg(*[F.percentile(t, 0.5).alias(t) for t in types])


def bootstrap_interval(
    scores: DataFrame,
    by: str = "run_id",
    types: Sequence[str] = ROUGE_TYPES,
    resamples: int = 1000,
    seed: int = 0,
    confidence: float = 0.95,
) -> DataFrame:
    """``(by, rouge_type, low, mid, high)``: percentiles of the bootstrap means of each type.

    ``low`` and ``high`` are the (1 - confidence) / 2 and (1 + confidence) / 2 percentiles,
    ``mid`` the median (the value :func:`bootstrap_median` reports), all with linear
    interpolation between resample means. The same seed gives the same resamples as
    :func:`bootstrap_median`.
    """
    if not 0.0 < confidence < 1.0:
        raise ValueError(f"confidence must lie in (0, 1), got {confidence}")
    types = list(types)
    means = bootstrap_means(scores, by, types, resamples, seed)
    tail = (1.0 - confidence) / 2.0
    long = means.select(
        by,
        F.explode(F.array(*[F.struct(F.lit(t).alias("rouge_type"), F.col(t).alias("_m")) for t in types])).alias("_t"),
    ).select(by, "_t.rouge_type", "_t._m")
    q = long.groupBy(by, "rouge_type").agg(F.percentile("_m", [tail, 0.5, 1.0 - tail]).alias("_q"))
    return q.select(
        by, "rouge_type", F.col("_q")[0].alias("low"), F.col("_q")[1].alias("mid"), F.col("_q")[2].alias("high")
    )


def poisson_bootstrap_median(
    scores: DataFrame, by: str = "run_id", types: Sequence[str] = ROUGE_TYPES, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Median over resamples of Poisson(1)-weighted means per group (an approximation).

    The weights of c rows of equal score add up to a Poisson(c) count, so one count is drawn for each
    distinct score and resample, inside the task that holds the score. Resamples whose weights are
    all 0 are skipped.
    """
    types = _check(resamples, types)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros((3, len(types), resamples))
        for i, mine in rows.groupby("_type"):
            rng = _generator(rows, 3, i, int(rows["_part"].iloc[0]))
            found[:, i] = _weighted(mine, lambda lo, hi, counts: rng.poisson(counts, (hi - lo, len(counts))), resamples)
        return _part_row(by, rows, found[0], found[1].astype(np.int64), found[2].astype(np.int64))

    counted = spread(_distinct_scores(scores, by, types, seed), by, "_part")
    parts = counted.groupBy(by, "_part").applyInPandas(run, _part_schema(scores, by))
    means = _combine_parts(parts, by, types, resamples)
    return means.groupBy(by).agg(*[F.percentile(t, 0.5).alias(t) for t in types])
