"""Read-time column masking, by direct binding or by tag.

``apply_masks`` replaces each bound column with its policy's expression in a
single projection over the clear columns, so masks apply before any filter a
reader adds and every policy sees unmasked inputs. Policies are type
preserving, and role and time are literals, so Catalyst folds the role tests.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.masks import Policy
from strata.session import RunContext

TAG_KEY = "tags"


def apply_masks(df: DataFrame, bindings: Mapping[str, Policy], ctx: RunContext) -> DataFrame:
    """Mask bound columns; one policy per column."""
    unknown = set(bindings) - set(df.columns)
    if unknown:
        raise ValueError(f"policies bound to missing columns: {sorted(unknown)}")

    def other(name: str):
        return F.col(name)

    cols = []
    for name in df.columns:
        if name in bindings:
            dtype = df.schema[name].dataType
            cols.append(bindings[name](F.col(name), other, ctx).cast(dtype).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def with_tags(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Attach a tag to columns through their metadata."""
    out = df
    for name, tag in tags.items():
        meta = dict(df.schema[name].metadata)
        meta[TAG_KEY] = sorted(set(meta.get(TAG_KEY, [])) | {tag})
        out = out.withMetadata(name, meta)
    return out


def tagged_columns(df: DataFrame, tag: str) -> list[str]:
    return [f.name for f in df.schema.fields if tag in f.metadata.get(TAG_KEY, [])]


def mask_by_tag(df: DataFrame, tag_policies: Mapping[str, Policy], ctx: RunContext,
                direct: Mapping[str, Policy] | None = None) -> DataFrame:
    """Cover every tagged column with its tag's policy; a direct binding wins over a tag."""
    bindings: dict[str, Policy] = {}
    for tag, policy in tag_policies.items():
        for name in tagged_columns(df, tag):
            bindings[name] = policy
    bindings.update(direct or {})
    return apply_masks(df, bindings, ctx)


def masked_view(df: DataFrame, table_policies: Mapping[str, Policy], view_policies: Mapping[str, Policy],
                ctx: RunContext) -> DataFrame:
    """A view over a masked table; the view's own policies take priority."""
    table_masked = apply_masks(df, {k: v for k, v in table_policies.items() if k not in view_policies}, ctx)
    return apply_masks(table_masked, view_policies, ctx)
