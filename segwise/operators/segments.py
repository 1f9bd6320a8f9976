"""Rule segments and recommended-action lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.functions.rules import rule_segment

# A catalogue is shipped to executors as a literal map; above this many rows
# the caller should join instead.
CATALOG_MAX_ROWS = 10_000


def with_rule_segments(scores: DataFrame) -> DataFrame:
    """Add ``rfm_total`` and the first-matching-rule ``segment``."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scores.withColumn("rfm_total", (r + f + m).cast("int")) \
        .withColumn("segment", rule_segment(r, f, m))


@dataclass(frozen=True)
class ActionCatalog:
    """One action set of the ``segment_actions`` table: label -> (English, Spanish)."""

    name: str
    actions: dict

    @classmethod
    def load(cls, actions: DataFrame, action_set: str) -> "ActionCatalog":
        chosen = actions.where(F.col("action_set") == F.lit(action_set)) \
            .select("segment", "action_en", "action_es")
        # The catalogue is a fixed list of labels; refuse anything that has grown
        # beyond a lookup table before pulling it to the driver.
        rows = chosen.limit(CATALOG_MAX_ROWS + 1).collect()
        if len(rows) > CATALOG_MAX_ROWS:
            raise ValueError(f"action set {action_set!r} has more than {CATALOG_MAX_ROWS} rows")
        return cls(action_set, {r["segment"]: (r["action_en"], r["action_es"]) for r in rows})

    def _map(self, index: int) -> Column:
        pairs = []
        for label, texts in sorted(self.actions.items()):
            pairs += [F.lit(label), F.lit(texts[index])]
        if not pairs:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*pairs)

    def english(self, label: Column) -> Column:
        """English action of an exact (case-sensitive) label, null if absent."""
        return F.try_element_at(self._map(0), label)

    def spanish(self, label: Column) -> Column:
        return F.try_element_at(self._map(1), label)

    def combined(self, label: Column, fallback: str, sep: str = " / ") -> Column:
        """'English / Spanish' text; labels outside the set take ``fallback``'s row."""
        key = F.when(F.array_contains(F.array(*[F.lit(k) for k in sorted(self.actions)]), label),
                     label).otherwise(F.lit(fallback)) if self.actions else F.lit(fallback)
        return F.concat(self.english(key), F.lit(sep), self.spanish(key))


def with_bilingual_actions(df: DataFrame, catalog: ActionCatalog, label: str = "segment") -> DataFrame:
    """Add ``action_en`` and ``action_es`` by exact label; unknown labels get nulls."""
    return df.withColumn("action_en", catalog.english(F.col(label))) \
        .withColumn("action_es", catalog.spanish(F.col(label)))
