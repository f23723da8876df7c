"""The strongest spatial cluster of stunting in each report, and how likely chance alone would give one.

Circles grow around every village up to half of all children weighed. The one whose stunted children
exceed their share by the greatest likelihood ratio is the cluster. The same search over cases dealt out
at random tells how often chance does as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stuntlens.operators.maps import polygon_centroids

TRIALS = 999
CLUSTERS = ("report_id long, feature_nos array<long>, stunted double, weighed double, expected double, "
            "llr double, p_value double")


def likelihood_ratio(stunted, expected, total):
    """Logarithm of the likelihood ratio of more cases inside than expected; 0 where there aren't more."""
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = np.where(stunted > 0, stunted * np.log(stunted / expected), 0.0)
        outside = np.where(total > stunted, (total - stunted) * np.log((total - stunted) / (total - expected)), 0.0)
    return np.where(stunted > expected, inside + outside, 0.0)


def _least_counts(expected: np.ndarray, total: int, llr: float) -> np.ndarray:
    """The least whole number of cases in each window that reaches a likelihood ratio; total + 1 if none does."""
    low, high = np.zeros(len(expected), np.int64), np.full(len(expected), total + 1)
    while (low < high).any():
        middle = (low + high) // 2
        enough = (likelihood_ratio(middle, expected, total) >= llr - 1e-9) | (middle > total)
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return low


def strongest_cluster(x, y, weighed, stunted, trials: int = TRIALS, seed: int = 0):
    """(members, llr, p_value) of the strongest cluster among places, or None if no window has an excess."""
    total, children = stunted.sum(), weighed.sum()
    best, windows = (0.0, None), []
    for at in range(len(x)):
        distance = np.hypot(x - x[at], y - y[at])
        order = np.argsort(distance, kind="stable")
        held = np.cumsum(weighed[order])
        ends = np.flatnonzero((np.diff(distance[order], append=np.inf) > 0) & (held <= children / 2))
        if len(ends):
            llr = likelihood_ratio(np.cumsum(stunted[order])[ends], total * held[ends] / children, total)
            windows.append((order[:ends[-1] + 1], ends, held[ends] / children))
            if llr.max() > best[0]:
                best = llr.max(), order[:ends[llr.argmax()] + 1]
    if best[1] is None:
        return None
    return best[1], best[0], _chance(windows, weighed / children, round(total), best[0], trials, seed)


def _chance(windows: list, shares: np.ndarray, cases: int, llr: float, trials: int, seed: int) -> float:
    """How often cases dealt out at random give some window at least this likelihood ratio."""
    # A window reaches it with a probability of exp(-llr) at most (Chernoff's bound), so with a high one no trial would.
    if trials * sum(len(ends) for _, ends, _ in windows) * np.exp(-llr) < 1e-9:
        return 1 / (1 + trials)
    dealt = np.random.default_rng(seed).multinomial(cases, shares, size=trials).astype(np.int32)
    needed = _least_counts(cases * np.concatenate([share for _, _, share in windows]), cases, llr)
    at = 0
    for order, ends, _ in windows:  # trials that have reached it are done
        held = np.cumsum(dealt[:, order], axis=1, dtype=np.int32)
        reached = (held[:, ends] if len(ends) < len(order) else held) >= needed[at:at + len(ends)]
        dealt, at = dealt[~reached.any(axis=1)], at + len(ends)
    return (1 + trials - len(dealt)) / (1 + trials)


def _report_cluster(villages: pd.DataFrame) -> pd.DataFrame:
    villages = villages.sort_values("feature_no")
    d, s = villages["d"].to_numpy(), villages["s"].to_numpy()
    report = int(villages["report_id"].iloc[0])
    found = strongest_cluster(villages["x"].to_numpy(), villages["y"].to_numpy(), d, s, seed=abs(report))
    names = [field.split()[0] for field in CLUSTERS.split(", ")]
    if found is None:
        return pd.DataFrame(columns=names)
    members, llr, p_value = found
    inside = d[members].sum()
    return pd.DataFrame([(report, np.sort(villages["feature_no"].to_numpy()[members]), s[members].sum(), inside,
                          s.sum() * inside / d.sum(), llr, p_value)], columns=names)


def stunting_scan_clusters(placed: DataFrame, layers: DataFrame, lonlat: DataFrame) -> DataFrame:
    """The strongest cluster of each report with an excess of stunting anywhere.

    placed gives each village its polygon, layers (report_id, layer_id) each report its layer. A report's
    villages are one task's work, as is the sheet they came from.
    """
    points = placed.where("d > 0 AND s >= 0 AND s <= d").join(layers, "report_id").join(
        polygon_centroids(lonlat), ["layer_id", "feature_no"])
    return points.select("report_id", "feature_no", "x", "y", F.col("d"), F.col("s")).groupBy(
        "report_id").applyInPandas(_report_cluster, CLUSTERS)
