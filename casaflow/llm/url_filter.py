"""Allow or block web addresses by rules, and by boosted trees where no rule fits.

The rules label every address as blocked or not. Gradient-boosted trees learn
from these labels how blocked addresses look: length, depth, digits, entropy,
parameters, and how often the ends of the host name occur and are blocked. So
addresses that no rule knows are blocked if they look like blocked ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm.samples import sample_by_label
from casaflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Host and start of the path, each with its verdict.
RULES = (
    (ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
SAMPLE_ROWS = 20_000    # distinct addresses that the trees learn from, at most about
ENDINGS = 3             # host endings of one, two and three labels
BUCKETS = 1 << 13       # hash buckets of the endings of each length
_SHRINK = 10.0          # clean addresses added to those of each ending
_ROWS = 4096

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for null and for text without ``://``."""
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")),
                              "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))})


def rule_column(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    if not rules:
        return F.lit(None).cast("string")
    ordered = sorted((rule for _, rule in rules), key=lambda r: (-len(r), r))
    table = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(r.partition("/")[0]).alias("host"),
                               F.lit("".join(r.partition("/")[1:])).alias("path")) for r in ordered])
    fitting = F.filter(table, lambda r: F.startswith("path", r["path"]) & (
        (F.col("host") == r["host"]) | F.endswith("host", F.concat(F.lit("."), r["host"]))))
    return F.get(fitting, F.lit(0))["rule"]


class BoostedTrees:
    """Probability of label 1 by gradient-boosted trees with logistic loss over binned features."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.penalty = trees, depth, rate, bins, penalty
        self.edges, self.start, self.grown = [], 0.0, []

    def _codes(self, x: np.ndarray) -> np.ndarray:
        codes = [np.searchsorted(e, column, side="left") for e, column in zip(self.edges, x.T)]
        return np.array(codes, np.int64).reshape(len(self.edges), len(x)).T

    def fit(self, x: np.ndarray, y: np.ndarray, share: float | None = None) -> BoostedTrees:
        """Learn from rows of ``x`` with labels 0 and 1; without rows every probability is 0.

        ``share`` is the true share of label 1, if the rows hold more or less of it.
        """
        if not len(x):
            self.start = -np.inf
            return self
        self.edges = [np.unique(np.quantile(c, np.arange(1, self.bins) / self.bins, method="lower")) for c in x.T]
        codes, rows = self._codes(x), np.arange(len(x))
        drawn, true = np.clip([y.mean(), y.mean() if share is None else share], 1e-6, 1 - 1e-6)
        self.start = np.log(true / (1 - true))
        logit = np.full(len(x), np.log(drawn / (1 - drawn)))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-logit))
            slopes, node, splits = np.stack([p - y, p * (1 - p)]), np.zeros(len(x), np.int64), []
            for level in range(self.depth):
                feature, cut = self._best_splits(codes, slopes, node, 1 << level)
                splits.append((feature, cut))
                node = 2 * node + (codes[rows, feature[node]] > cut[node])
            total = [np.bincount(node, s, minlength=1 << self.depth) for s in slopes]
            leaves = -self.rate * total[0] / (total[1] + self.penalty)
            self.grown.append((splits, leaves))
            logit += leaves[node]
        return self

    def _best_splits(self, codes: np.ndarray, slopes: np.ndarray, node: np.ndarray, nodes: int):
        """Feature and highest bin of the left side for each node; a node without a gain sends all rows left."""
        features = codes.shape[1]
        cell = ((node[:, None] * features + np.arange(features)) * self.bins + codes).ravel()
        g, h = (np.bincount(cell, np.repeat(s, features), minlength=nodes * features * self.bins).reshape(
            nodes, features, self.bins).cumsum(2) for s in slopes)
        g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
        gain = g * g / (h + self.penalty) + (g_all - g) ** 2 / (h_all - h + self.penalty) - g_all ** 2 / (
            h_all + self.penalty)
        gain[(h < 1) | (h_all - h < 1)] = 0
        best = gain.reshape(nodes, -1).argmax(1)
        cut = np.where(gain.reshape(nodes, -1).max(1) > 1e-9, best % self.bins, self.bins)
        return best // self.bins, cut

    def predict(self, x: np.ndarray) -> np.ndarray:
        logit = np.full(len(x), self.start)
        codes, rows = self._codes(x), np.arange(len(x))
        for splits, leaves in self.grown:
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = 2 * node + (codes[rows, feature[node]] > cut[node])
            logit += leaves[node]
        return 1 / (1 + np.exp(-logit))


def lexical_features(urls: Sequence[str | None], hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
    """Lengths, depth, shares of kinds of characters, entropy and parameters of addresses, one row each."""
    data = [(u or "").encode("utf-8", "replace") for u in urls]
    size = np.array([len(d) for d in data], int)
    counts = np.bincount(np.repeat(np.arange(len(data)), size) * 256 + np.frombuffer(b"".join(data), np.uint8),
                         minlength=len(data) * 256).reshape(-1, 256)
    share = counts / np.maximum(size, 1)[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(1)
    count = {c: counts[:, ord(c)] for c in "-=%"}
    return np.column_stack([
        size, [len(h) for h in hosts], [h.count(".") for h in hosts], [h.count("-") for h in hosts],
        [sum(map(str.isdigit, h)) for h in hosts], [len(p) for p in paths],
        [len([s for s in p.split("/") if s]) for p in paths], share[:, 48:58].sum(1), share[:, 65:91].sum(1), entropy,
        count["-"], count["="], count["%"]]).astype(float)


def with_endings(pages: DataFrame) -> DataFrame:
    """Add ``endings``: the bucket of each ending of the host, from one label to :data:`ENDINGS`."""
    return pages.withColumn("endings", F.array(*[
        (F.pmod(F.xxhash64(F.substring_index("host", ".", -k), F.lit(k)), F.lit(BUCKETS)) + (k - 1) * BUCKETS).cast("int")
        for k in range(1, ENDINGS + 1)]))


def ending_counts(pages: DataFrame) -> np.ndarray:
    """Addresses and blocked addresses for each bucket of endings, counted apart for either ``half``.

    All rows of ``endings``, ``half`` and ``blocked`` count. The result has a fixed size.
    """
    sums = [F.count_if((F.col("half") == half) & only).cast("double")
            for half in (0, 1) for only in (F.lit(True), F.col("blocked"))]
    out = np.zeros((ENDINGS * BUCKETS, 2, 2))
    for row in pages.select("half", "blocked", F.explode("endings").alias("ending")).groupBy("ending").agg(
            F.array(*sums).alias("sums")).collect():
        out[row["ending"]] = np.reshape(row["sums"], (2, 2))
    return out


def ending_features(counts: np.ndarray, endings: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Share of all addresses that have each ending, and the share of blocked ones among them.

    Every row takes both from the other ``half``, so that its own label has no part in them.
    """
    found = counts[endings, :, :][np.arange(len(half)), :, 1 - half]        # rows, endings, counts
    everything = counts[:BUCKETS, :, 0].sum(0)[1 - half][:, None]
    return np.hstack([found[..., 0] / np.maximum(everything, 1), found[..., 1] / (found[..., 0] + _SHRINK)])


def _endings_of(rows: pd.DataFrame) -> np.ndarray:
    return np.array(list(rows["endings"]), np.int64).reshape(len(rows), ENDINGS)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``rule``, ``verdict`` and ``risk`` for each row of ``page_id`` and ``url``.

    The longest fitting rule decides; its text is in ``rule``. Elsewhere an
    address is blocked if ``risk``, the trees' probability that a rule would
    block it, is at least one half. The trees learn from about ``sample_rows``
    distinct addresses, half of them blocked as far as there are so many, and
    are set right for the true share. Host endings are counted over all rows.
    If no rule blocks anything, the risk is close to 0. Null addresses and those without ``://`` have an empty host and
    path, fit no rule and are judged by the trees. Repeated rows are judged
    each; columns other than the two play no part.
    """
    blocked = F.coalesce(F.col("rule").isin([rule for verdict, rule in rules if verdict == BLOCK]), F.lit(False))
    rows = with_endings(with_host_and_path(pages.select("page_id", "url"))).withColumn("rule", rule_column(rules))
    rows = rows.withColumns({"blocked": blocked,
                             "half": F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)).cast("int")})
    counts = ending_counts(rows)
    sample = sample_by_label(rows, "blocked", "url", sample_rows).select(
        "url", "host", "path", "blocked", "half", "endings").distinct().toPandas().sort_values("url")
    x = np.hstack([lexical_features(list(sample["url"]), list(sample["host"]), list(sample["path"])),
                   ending_features(counts, _endings_of(sample), sample["half"].to_numpy(int))])
    total = counts[:BUCKETS].sum((0, 1))
    model = BoostedTrees().fit(x, sample["blocked"].to_numpy(float), share=total[1] / max(total[0], 1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                some = batch[at:at + _ROWS]
                risk = model.predict(np.hstack([
                    lexical_features(list(some["url"]), list(some["host"]), list(some["path"])),
                    ending_features(counts, _endings_of(some), some["half"].to_numpy(int))]))
                judged = np.where(some["rule"].notna(), some["blocked"], risk >= 0.5)
                verdict = np.where(judged.astype(bool), BLOCK, ALLOW).astype(object)
                yield some[["page_id", "host", "path", "rule"]].assign(verdict=verdict, risk=risk)

    return rows.select("page_id", "url", "host", "path", "rule", "blocked", "half", "endings").mapInPandas(
        run, "page_id long, host string, path string, rule string, verdict string, risk double")


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(read_table(spark, folder, "pages"))
