"""Build a Merkle manifest for a table: a root hash covering every row, and an inclusion proof for each row.

The trees are evaluated by time-forward processing (Chiang et al., 1995). Nodes are visited in label order and exchange
messages through a priority queue keyed by the recipient's label, which avoids random lookups. A bottom-up pass sends
digests to parents, and a top-down pass sends proof suffixes to children.

The queue uses external memory. Each tree is split into bands of a few levels, and each band into subtrees that are
processed in parallel. Messages that leave a subtree go to a materialized table, which Spark sorts by label for the
next band; only the current subtree's messages are held in an in-memory heap.
"""

import hashlib
import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.corpus import stored
from tillwise.operators.joins import repartition_without_coalescing
from tillwise.operators.ordering import with_position

_SUBTREE_KEY_COLUMNS = ("tree", "subtree")
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
# Fields propagated down to each node: the subroot and root digests, and the proof steps from the node to the root.
_PROOF_SCHEMA = pa.schema(
    {"subroot": pa.string(), "root": pa.string(), "proof": pa.list_(_PROOF_STEP_TYPE)}
)

# A node's level (zero at the bottom of its subtree) and its position within that level.
_Label = tuple[int, int]


def row_digest(*columns: str | Column) -> Column:
    """Return the hex SHA-256 of the values as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    encoded = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(
    leaf: str | Column, proof: str | Column = "proof"
) -> Column:
    """Recompute the root from a leaf digest and its proof. It matches the manifest only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def build_merkle_manifest(
    df: DataFrame,
    leaf: Column,
    key: str = "doc_id",
    section: str = "lang",
    extra_cols: Mapping[str, Column] | None = None,
    fan_out: int = 8,
    band_levels: int = 3,
) -> DataFrame:
    """Return each row's ``key``, ``section``, ``leaf``, ``subroot``, ``root`` and ``proof``, then its ``extra_cols``.

    Each section has a tree over its ``leaf`` digests, ordered by key. At each level, every group of ``fan_out``
    consecutive nodes (the last may be smaller) is reduced to the SHA-256 of their concatenated hex digests, until only
    the section's subroot remains. The subroots, in byte order of their sections, are reduced to the root in the same
    way. A proof has one step per level up to the root: the concatenated sibling digests ``before`` and ``after`` the
    node on the row's path.

    A task holds ``fan_out ** band_levels`` nodes at a time, regardless of the size or number of sections. Only digests
    and the extra columns are shuffled, so texts may have any length.

    A null section sorts first, before the empty string, and a null key sorts first within its section. Ties on the key
    are broken by leaf digest, and duplicate rows each get a leaf. Other columns are ignored. Empty input produces an
    empty manifest.
    """
    if fan_out < 2 or band_levels < 1:
        raise ValueError(
            "A node needs at least two children, and a band at least one level."
        )
    shape, extra_cols = _Subtree(fan_out, band_levels), extra_cols or {}
    fields = {
        "key": F.col(key),
        "section": F.col(section),
        **{f"carried_{name}": extra_cols[name] for name in extra_cols},
    }
    tree_id = F.coalesce(F.concat(F.lit("+"), F.col(section).cast("string")), F.lit(""))
    entries = stored(
        df.select(
            tree_id.alias("tree"),
            leaf.alias("digest"),
            F.struct(*(column.alias(name) for name, column in fields.items())).alias(
                "entry"
            ),
            F.monotonically_increasing_id().alias("copy_no"),
        )
    )
    leaves = _with_node_positions(entries, "entry.key", "digest", "copy_no").drop(
        "copy_no"
    )
    *lower_bands, subroots = _build_trees_bottom_up(leaves, shape)
    sections = subroots.selectExpr("'' AS tree", "digest", "tree AS entry")
    *upper_bands, root = _build_trees_bottom_up(
        _with_node_positions(sections, "entry"), shape
    )

    root_proof = root.withColumns(
        {"subroot": F.lit(None), "root": F.col("digest"), "proof": F.array()}
    )
    subroot_proofs = _propagate_proofs_down(upper_bands, root_proof, shape).withColumns(
        {
            "tree": F.col("entry"),
            "place": F.lit(0).cast("long"),
            "subroot": F.col("digest"),
        }
    )
    return _propagate_proofs_down(lower_bands, subroot_proofs, shape).select(
        F.col("entry.key").alias(key),
        F.col("entry.section").alias(section),
        F.col("digest").alias("leaf"),
        *_PROOF_SCHEMA.names,
        *(F.col("entry")[f"carried_{name}"].alias(name) for name in extra_cols),
    )


def _with_node_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add ``place``, each node's zero-based position within its ``tree``."""
    return with_position(nodes, order_by, ["tree"]).selectExpr(
        "* EXCEPT (position)", "position - 1 AS place"
    )


def _build_trees_bottom_up(nodes: DataFrame, shape: "_Subtree") -> list[DataFrame]:
    """Return the input nodes of each band, from ``nodes`` upwards, followed by the roots of all trees."""

    def compute_subtree_root(subtree_key: tuple, subtree_nodes: pa.Table) -> pa.Table:
        tree_id, position = (part.as_py() for part in subtree_key)
        _, digest, _ = shape.deliver_digests(subtree_nodes, is_first=position == 0)
        return pa.table({"tree": [tree_id], "place": [position], "digest": [digest]})

    bands = [stored(nodes)]
    max_position = bands[0].agg(F.max("place")).first()[0] or 0
    while max_position or len(bands) == 1:
        subtrees = _with_subtree(bands[-1], shape).groupBy(*_SUBTREE_KEY_COLUMNS)
        bands.append(
            stored(
                subtrees.applyInArrow(
                    compute_subtree_root, "tree string, place long, digest string"
                )
            )
        )
        max_position //= shape.width
    return bands


def _propagate_proofs_down(
    bands: Sequence[DataFrame], proofs_df: DataFrame, shape: "_Subtree"
) -> DataFrame:
    """Propagate the ``_PROOF_SCHEMA`` columns down from each tree's root and return the lowest band's nodes."""

    def attach_proofs(
        subtree_key: tuple, nodes: pa.Table, parent_table: pa.Table
    ) -> pa.Table:
        (parent,) = parent_table.to_pylist()
        root_label, _, children = shape.deliver_digests(
            nodes, is_first=subtree_key[1].as_py() == 0
        )
        proofs = shape.deliver_suffixes(root_label, children, parent["proof"])
        nodes = nodes.sort_by("place").drop_columns("subtree")
        for field in _PROOF_SCHEMA:
            values = (
                proofs if field.name == "proof" else [parent[field.name]] * len(nodes)
            )
            nodes = nodes.append_column(field, pa.array(values, field.type))
        return nodes

    fields = from_arrow_schema(_PROOF_SCHEMA).fields
    for nodes in bands[::-1]:
        parent_proofs = proofs_df.select(
            "tree",
            F.col("place").alias("subtree"),
            *(F.col(field.name).cast(field.dataType) for field in fields),
        )
        proofs_df = (
            repartition_without_coalescing(
                _with_subtree(nodes, shape), *_SUBTREE_KEY_COLUMNS
            )
            .groupBy(*_SUBTREE_KEY_COLUMNS)
            .cogroup(parent_proofs.groupBy(*_SUBTREE_KEY_COLUMNS))
            .applyInArrow(attach_proofs, StructType([*nodes.schema, *fields]))
        )
    return proofs_df


def _with_subtree(nodes: DataFrame, shape: "_Subtree") -> DataFrame:
    return nodes.withColumn("subtree", F.expr(f"place div {shape.width}"))


@dataclass(frozen=True)
class _Subtree:
    """The shape of a band's subtrees, with the bottom-up and top-down passes over a single subtree."""

    fan_out: int
    levels: int

    @property
    def width(self) -> int:
        return self.fan_out**self.levels

    def deliver_digests(
        self, nodes: pa.Table, is_first: bool
    ) -> tuple[_Label, str, dict[_Label, list[str]]]:
        """Hash a subtree bottom-up. Return its root's label and digest, and each internal node's child digests."""
        positions = [pos % self.width for pos in nodes["place"].to_pylist()]
        # Each message is (parent label, child position, child digest).
        queue = [
            ((1, pos // self.fan_out), pos, value)
            for pos, value in zip(positions, nodes["digest"].to_pylist())
        ]
        heapq.heapify(queue)
        children = {}
        while True:
            label, _, digest = queue[0]
            level, pos = label
            # The first subtree reduces to a single node early only if it is the whole tree.
            if level > self.levels or is_first and len(queue) == 1:
                return (level - 1, 0), digest, children
            child_digests = children[label] = []
            while queue and queue[0][0] == label:
                child_digests.append(heapq.heappop(queue)[-1])
            digest = hashlib.sha256("".join(child_digests).encode()).hexdigest()
            heapq.heappush(queue, ((level + 1, pos // self.fan_out), pos, digest))

    def deliver_suffixes(
        self, root_label: _Label, children: Mapping[_Label, list[str]], suffix: list
    ) -> list[list]:
        """Extend the subtree root's proof ``suffix`` top-down and return the proofs of its leaves, in order."""
        queue = [(-root_label[0], -root_label[1], suffix)]
        proofs = []
        while queue:
            negated_level, negated_pos, suffix = heapq.heappop(queue)
            if negated_level == 0:
                proofs.append(suffix)
                continue
            siblings = children[-negated_level, -negated_pos]
            for child in range(len(siblings)):
                step = {
                    "before": "".join(siblings[:child]),
                    "after": "".join(siblings[child + 1 :]),
                }
                heapq.heappush(
                    queue,
                    (
                        negated_level + 1,
                        negated_pos * self.fan_out - child,
                        [step, *suffix],
                    ),
                )
        return proofs[::-1]
