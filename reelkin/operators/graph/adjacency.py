"""A cached adjacency list for iterative algorithms, so each iteration shuffles only vertex state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.graph.edges import drop_null_neighbors
from reelkin.operators.joins import lookup_join
from reelkin.operators.layout import num_partitions_for_work
from reelkin.storage.scratch import materialize

EDGES_PER_TASK = 2_000_000
BLOCKS_PER_TASK = 4
SMALLEST_BLOCK = 1_000


class Adjacency:
    """Adjacency lists in blocks of bounded size, partitioned, sorted and cached by block.

    To limit skew, a hub's neighbours are salted into several blocks across partitions, and its
    state is replicated to each block. Use as a context manager: the cache is unpersisted on exit,
    so results must be materialized before then. Blocks on a lost executor are recomputed from
    the input.
    """

    def __init__(self, lists: DataFrame, blocks_per_task: int = BLOCKS_PER_TASK):
        """Partition and cache ``lists``, which has ``vertex``, ``neighbors`` and ``line_no``.

        ``line_no`` distinguishes rows of the same vertex. Increase ``blocks_per_task`` if a hub
        will send many state rows.
        """
        degrees = lists.groupBy("vertex").agg(
            F.sum(F.size("neighbors")).alias("degree")
        )
        num_edges, max_degree = (
            n or 0 for n in degrees.agg(F.sum("degree"), F.max("degree")).first()
        )
        num_partitions = num_partitions_for_work(lists, num_edges, EDGES_PER_TASK)
        block_size = max(
            SMALLEST_BLOCK, num_edges // (num_partitions * blocks_per_task)
        )

        self._hubs = None
        if max_degree > block_size:
            num_blocks = F.ceil(F.col("degree") / block_size).alias("_blocks")
            self._hubs = materialize(
                degrees.select("vertex", num_blocks).where(F.col("_blocks") > 1)
            )
            block_id = F.zeroifnull(F.pmod(F.xxhash64("line_no"), F.col("_blocks")))
            lists = lookup_join(lists, self._hubs, "vertex", "left").withColumn(
                "_block", block_id
            )

        self._key = ["vertex"] if self._hubs is None else ["vertex", "_block"]
        self._blocks = (
            lists.select(*self._key, "neighbors")
            .repartition(num_partitions, *self._key)
            .groupBy(self._key)
            .agg(F.flatten(F.collect_list("neighbors")).alias("neighbors"))
            .sortWithinPartitions(self._key)
            .persist()
        )
        self._blocks.count()

    @classmethod
    def of_links(
        cls, links: DataFrame, blocks_per_task: int = BLOCKS_PER_TASK
    ) -> "Adjacency":
        """Build an ``Adjacency`` from an edge list of ``vertex`` and ``neighbor``."""
        neighbor = F.col("neighbor")
        adj_lists = drop_null_neighbors(links).select(
            "vertex", F.array(neighbor), neighbor
        )
        return cls(adj_lists.toDF("vertex", "neighbors", "line_no"), blocks_per_task)

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each row to its vertex's neighbours. In the result, ``vertex`` is the recipient."""
        payload_cols = [name for name in state.columns if name != "vertex"]
        if self._hubs is not None:
            block_ids = F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)
            state = lookup_join(state, self._hubs, "vertex", "left")
            state = state.withColumn("_block", F.explode(block_ids))
        joined = self._blocks.join(state.hint("merge"), self._key)
        return joined.select(F.explode("neighbors").alias("vertex"), *payload_cols)
