"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from blocktally.llm.jaccard.join import (
    keep_one_per_group,
    near_duplicate_groups,
    similar_pairs,
)
from blocktally.llm.jaccard.partenum import PartEnum

__all__ = ["PartEnum", "keep_one_per_group", "near_duplicate_groups", "similar_pairs"]
