"""Connected components, with every round kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.llm.common import cut_lineage
from strata.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``a`` and ``b``): the smallest id it can reach."""
    return components.connected_components(links, cut_lineage)
