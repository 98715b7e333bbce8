"""The attack taxonomy as plan-time metadata.

The taxonomy is a fixed table of a few rows (class, family, is_malicious,
hypothesis_order). Operators that build one expression per class (probability
positions, hypothesis columns, wide confusion columns) read it once on the
driver; the row count is checked so that a wrong input fails loudly instead of
flooding the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

MAX_TAXONOMY_ROWS = 1000


@dataclass(frozen=True)
class Taxonomy:
    classes: list[str]            # sorted class names (order of p_subtype)
    families: list[str]           # sorted family names (order of p_family)
    family_of: dict[str, str]
    malicious: dict[str, bool]
    hypothesis_order: dict[str, int]

    def members(self, family: str) -> list[str]:
        """Classes of a family in class order (order of a specialist's p_focused)."""
        return [c for c in self.classes if self.family_of[c] == family]

    @property
    def malicious_classes(self) -> list[str]:
        return sorted((c for c in self.classes if self.malicious[c]), key=lambda c: (self.hypothesis_order[c], c))


def load_taxonomy(taxonomy: DataFrame) -> Taxonomy:
    rows = taxonomy.select("attack_type", "family", "is_malicious", "hypothesis_order").limit(MAX_TAXONOMY_ROWS + 1).collect()
    if len(rows) > MAX_TAXONOMY_ROWS:
        raise ValueError(f"taxonomy has more than {MAX_TAXONOMY_ROWS} rows")
    if not rows:
        raise ValueError("taxonomy is empty")
    classes = sorted(r["attack_type"] for r in rows)
    return Taxonomy(
        classes=classes,
        families=sorted({r["family"] for r in rows}),
        family_of={r["attack_type"]: r["family"] for r in rows},
        malicious={r["attack_type"]: bool(r["is_malicious"]) for r in rows},
        hypothesis_order={r["attack_type"]: int(r["hypothesis_order"]) for r in rows},
    )
