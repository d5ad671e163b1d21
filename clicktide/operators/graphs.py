"""Iterative graph algorithms on edge tables.

Each iteration is materialized to storage, which truncates lineage and tolerates executor loss. It
also lets adaptive query execution (AQE) split skewed keys in joins between the resulting tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.session import get_parallelism, get_shuffle_partitions
from clicktide.sources.folders import cached, materialize, temporary_folder

_STEPS_PER_TABLE = 5


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Return ``node, component`` for each integer node with a ``source, target`` edge to another.

    A component is labelled with one of its node IDs. Each iteration merges every node into its
    lowest-priority neighbour, until no edges remain. Odd iterations use random priorities, which
    shrinks even a long chain by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Even iterations use the node ID, which contracts a star
    centred on its smallest node in one step. The result is materialized in ``folder``, or in shared
    scratch space by default.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_folder:
        edges = edges.filter(F.col("source") != F.col("target"))
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                materialize(_choose_representatives(edges, len(mappings)), temp_folder)
            )
            edges = materialize(_contract_edges(edges, mappings[-1]), temp_folder)
        labels = mappings.pop().toDF("node", "component")
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("merged_into", "component"), "merged_into", "left"
            )
            component = F.coalesce("component", "merged_into").alias("component")
            labels = labels.select("node", component)
        return materialize(labels, folder)


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.col(node_col)
        )

    prefer_source = get_priority("source") < get_priority("target")
    candidate = F.when(prefer_source, F.col("source")).otherwise(F.col("target"))
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            candidate.alias("winner"),
        )
        .groupBy("node")
        .agg(F.min_by("winner", get_priority("winner")).alias("merged_into"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, dropping self-loops and duplicate edges.

    After the first join, a high-degree node's edges are duplicates of one row. They are
    deduplicated at that point because they compress too well for AQE to detect the skew.
    """
    return (
        edges.join(mapping.toDF("source", "a"), "source")
        .select("a", "target")
        .distinct()
        .join(mapping.toDF("target", "b"), "target")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target"))
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    task_edges: int = 100_000,
) -> DataFrame:
    """Compute weighted PageRank over distinct ``source, target, weight`` edges.

    Returns ``node, weight_in, weight_out, score``. Scores sum to 1 and each is within the relative
    ``tolerance`` of its exact value. A node with more than ``task_edges`` outgoing edges is salted
    so that no single task has to process them all.
    """
    spark = edges.sparkSession
    with temporary_folder(spark, "page-rank") as folder:
        edges = materialize(edges, folder)
        nodes = materialize(_compute_node_stats(edges, task_edges), folder)
        mean_weight, max_parts = nodes.select(
            F.avg("weight_in"), F.max("parts")
        ).first()
        join_keys = ["id"] if max_parts == 1 else ["id", "part"]
        num_partitions = min(
            get_shuffle_partitions(spark),
            max(get_parallelism(spark), edges.count() // task_edges),
        )
        transitions = materialize(
            _build_transitions(edges, nodes, damping), folder
        ).repartition(num_partitions, *join_keys)
        initial_score = 1 - damping + damping * F.col("weight_in") / F.lit(mean_weight)
        with cached(transitions.sortWithinPartitions(*join_keys)) as sorted_transitions:
            solver = _PowerIteration(sorted_transitions, join_keys, damping)
            scores, total = solver.converge(
                nodes.withColumn("score", initial_score), tolerance, folder
            )
        score = (F.col("score") / F.lit(total)).alias("score")
        ranked = nodes.join(scores, "id").select(
            "node", "weight_in", "weight_out", score
        )
        return materialize(ranked)


def _compute_node_stats(edges: DataFrame, task_edges: int) -> DataFrame:
    is_outgoing = F.col("side") == 0
    return (
        edges.select(
            "weight", F.posexplode(F.array("source", "target")).alias("side", "node")
        )
        .groupBy("node")
        .agg(
            F.sum(F.when(is_outgoing, 0).otherwise(F.col("weight"))).alias("weight_in"),
            F.sum(F.when(is_outgoing, F.col("weight")).otherwise(0)).alias(
                "weight_out"
            ),
            (F.count_if(is_outgoing) / task_edges + 1).cast("int").alias("parts"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of its score that node ``id`` sends to node ``to`` in each step.

    ``part`` is the salt. Every node also gets a zero-weight self-loop, so that each step produces a
    row for every node.
    """
    targets = nodes.select("node", "id", "parts").toDF("target", "to", "to_parts")
    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .join(targets, "target")
        .select(
            "id",
            F.pmod(F.hash("to"), "parts").alias("part"),
            "to",
            "to_parts",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
    )
    return transitions.union(nodes.select("id", F.lit(0), "id", "parts", F.lit(0.0)))


@dataclass(frozen=True)
class _PowerIteration:
    """Power iteration over the transition table ``flows``, partitioned and sorted by ``source``."""

    flows: DataFrame
    source: list[str]
    damping: float

    def converge(
        self, scores: DataFrame, tolerance: float, folder: str
    ) -> tuple[DataFrame, float | None]:
        """Iterate until the error bound is within ``tolerance``; return the scores and their sum.

        A node's ``floor`` is the score it receives from random jumps over two steps. The exact
        scores and the remaining error are the same series, applied to the floors and to the last
        two-step change respectively. The relative error is therefore bounded by the largest ratio
        of change to floor; normalising can at most double it.
        """
        jump = 1 - self.damping
        floors = self._advance(
            scores.withColumn("score", F.lit(1.0)), jump=1.0, steps=1
        )
        jump_prob = (
            F.when(F.col("weight_out") > 0, jump).otherwise(1.0).alias("jump_chance")
        )
        constants = scores.select("id", jump_prob).join(
            floors.toDF("id", "parts", "floor"), "id"
        )
        constants = materialize(constants.drop("parts"), folder)
        while True:
            previous = self._advance(scores, jump, _STEPS_PER_TABLE - 2)
            current = self._advance(previous, jump, 2)
            joined = current.join(
                previous.withColumnRenamed("score", "earlier"), ["id", "parts"]
            )
            scores = materialize(joined.join(constants, "id"), folder)
            total, next_jump, error = scores.select(
                F.sum("score"),
                F.avg(F.col("score") * F.col("jump_chance")),
                F.max(
                    F.abs(F.col("score") - F.col("earlier")) / (F.col("floor") * jump)
                ),
            ).first()
            if total is None or error <= tolerance / (2 + tolerance):
                return scores, total
            jump = next_jump

    def _advance(self, scores: DataFrame, jump: float, steps: int) -> DataFrame:
        """Propagate scores along the edges, adding ``jump`` to every node at each step."""
        salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        target = F.col("to").alias("id")
        parts = F.max("to_parts").alias("parts")
        new_score = (F.sum(F.col("score") * F.col("share")) + jump).alias("score")
        for _ in range(steps):
            contribs = scores.select("id", salt, "score").join(
                self.flows.hint("merge"), self.source
            )
            scores = contribs.groupBy(target).agg(parts, new_score)
        return scores
