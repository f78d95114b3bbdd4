"""An inverted file (IVF) index for searching an embedding store without a full scan.

Vectors are clustered into cells and partitioned by cell. Each question is compared only with the
notes in its nearest cells, and partitions that no question probes are pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, exists, explode, lit

from triplake.operators.joins import lookup_join
from triplake.plans.retrieval.embedders import WORD_COUNTS, Embedder
from triplake.plans.retrieval.store import embed_questions, find_nearest_notes
from triplake.sources.literals import create_literal_df
from triplake.storage.layouts import ColumnPartitioning
from triplake.storage.lease import sole_writer
from triplake.storage.scratch import ScratchDirectory, materialize
from triplake.storage.tables import Table

_TRAINING_STEPS = 8


@dataclass(frozen=True)
class NoteIndex:
    """An IVF index stored in two tables, ``<name>_vectors`` and ``<name>_cells``."""

    spark: SparkSession
    name: str

    @property
    def vectors(self) -> Table:
        """The table of note IDs and vectors, partitioned by cell."""
        return Table(self.spark, f"{self.name}_vectors", ColumnPartitioning("cell"))

    @property
    def cells(self) -> Table:
        """The table of cell centroids."""
        return Table(self.spark, f"{self.name}_cells")

    def build(self, store_df: DataFrame) -> None:
        """Create or replace the index from a store's rows."""
        clustered, centroids = _cluster_notes(_select_nonzero_vectors(store_df))
        self.vectors.replace(clustered.hint("rebalance", "cell"))
        schema = "cell bigint, centre array<double>"
        self.cells.replace(create_literal_df(self.spark, enumerate(centroids), schema))

    def catch_up(self, store_df: DataFrame) -> None:
        """Incrementally index new notes, assigning each to the cell with the nearest centroid.

        Existing files and centroids are unchanged, so rerun :meth:`build` after the store has grown
        significantly or been replaced. Falls back to a full build if the index has no cells.
        """
        with sole_writer(self.vectors):
            if not self.cells.exists() or self.cells.read().isEmpty():
                self.build(store_df)
                return
            with ScratchDirectory(self.spark) as scratch:
                indexed_ids = self.vectors.read().select("note_id")
                new_notes = scratch.keep(
                    lookup_join(
                        _select_nonzero_vectors(store_df),
                        indexed_ids,
                        "note_id",
                        "left_anti",
                    )
                )
                if not new_notes.isEmpty():
                    self.vectors.append(
                        self._placed(new_notes, scratch).hint("rebalance", "cell")
                    )

    def search(
        self,
        questions: DataFrame,
        limit: int,
        probes: int | None = None,
        embedder: Embedder = WORD_COUNTS,
    ) -> DataFrame:
        """Return the approximate nearest notes for each question, with exact scores."""
        queries = materialize(self.probe(questions, probes, embedder))
        probed_cells = queries.select(explode("cells")).distinct().collect()
        return find_nearest_notes(
            self.vectors.read_partitions(row[0] for row in probed_cells), queries, limit
        )

    def probe(
        self,
        questions: DataFrame,
        probes: int | None = None,
        embedder: Embedder = WORD_COUNTS,
    ) -> DataFrame:
        """Return each question's ``vector`` and the ``cells`` with the nearest centroids.

        ``probes`` defaults to 1.5 times the square root of the cell count, so the fraction of the
        store scanned per question decreases as the store grows.
        """
        probes = probes or math.ceil(1.5 * math.sqrt(self.cells.read().count() or 1))
        queries = materialize(embed_questions(questions, embedder, self.vectors.read()))
        nearest = find_nearest_notes(
            self.cells.read().toDF("note_id", "vector"), queries, probes
        )
        cells = collect_list(col("note_id").cast("int")).alias("cells")
        return queries.join(nearest.groupBy("question_id").agg(cells), "question_id")

    def _placed(self, notes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
        """Assign each note to its nearest ``cell``, or to cell 0 if it matches no centroid."""
        centroids = self.cells.read().toDF("note_id", "vector")
        nearest = find_nearest_notes(centroids, notes.toDF("question_id", "vector"), 1)
        assignments = scratch.keep(
            nearest.select("question_id", "note_id").toDF("note_id", "cell")
        )
        return lookup_join(notes, assignments, "note_id").fillna({"cell": 0})


def _select_nonzero_vectors(store_df: DataFrame) -> DataFrame:
    return store_df.select("note_id", "vector").filter(
        exists("vector", lambda x: x != 0)
    )


def _cluster_notes(notes: DataFrame) -> tuple[DataFrame, list[list[float]]]:
    """Run k-means on normalized vectors; return the notes with their ``cell``, and the centroids.

    Training uses all distinct normalized vectors, with k set to twice the square root of their count.
    """
    dense = notes.withColumn(
        "dense", array_to_vector(col("vector").cast("array<double>"))
    )
    normalized = Normalizer(inputCol="dense", outputCol="features").transform(dense)
    with ScratchDirectory(notes.sparkSession) as scratch:
        # Deduplicate so that repeated texts don't produce several centroids at the same point.
        training_df = scratch.keep(normalized.select("features").distinct())
        num_vectors = training_df.count()
        if num_vectors < 2:
            trivial_centroids = [
                row.features.toArray().tolist() for row in training_df.collect()
            ]
            return notes.withColumn("cell", lit(0)), trivial_centroids
        kmeans = KMeans(
            initMode="random", maxIter=_TRAINING_STEPS, seed=1, predictionCol="cell"
        )
        model = kmeans.setK(2 * math.isqrt(num_vectors)).fit(training_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return model.transform(normalized).select(*notes.columns, "cell"), centroids
