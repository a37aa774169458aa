"""Batch jobs on graphs: loading edge and name files, and reporting on the graph of people."""

from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.text import escape_line_breaks, format_tuple
from rillworks.graph import people, triangles
from rillworks.graph.edges import get_vertex_ids, order_endpoints
from rillworks.graph.model import PropertyGraph
from rillworks.jobs.base import BatchJob
from rillworks.plans.concurrency import run_concurrently
from rillworks.plans.lineage import checkpoint, observe, release
from rillworks.sources import filesystem, graph_files
from rillworks.sources.lines import read_lines, write_lines
from rillworks.sources.parquet import write_table


@dataclass(frozen=True, kw_only=True)
class LoadEdges(BatchJob):
    """Load edge-list files into the table `output`. Malformed lines are skipped, or fail a `strict` load."""

    files: str
    output: str
    smaller_first: bool = True
    strict: bool = False

    def run(self, spark: SparkSession) -> DataFrame:
        lines = read_lines(spark, self.files)
        if self.strict:
            graph_files.raise_if_malformed(graph_files.malformed_edge_lines(lines))
        edges = graph_files.parse_edges(lines, self.smaller_first)
        output_df = edges.selectExpr(
            "file_name", "line_no", "src AS src_id", "dst AS dst_id", "1 AS weight"
        )
        return write_table(output_df, self.output)


@dataclass(frozen=True, kw_only=True)
class LoadNames(BatchJob):
    """Load `id,name` files into the table `output`. Malformed lines are skipped, or fail a `strict` load."""

    files: str
    output: str
    strict: bool = False

    def run(self, spark: SparkSession) -> DataFrame:
        lines = read_lines(spark, self.files)
        if self.strict:
            graph_files.raise_if_malformed(graph_files.malformed_name_lines(lines))
        names = graph_files.parse_names(lines).withColumnsRenamed(
            {"id": "user_id", "name": "user_name"}
        )
        return write_table(names, self.output)


@dataclass(frozen=True, kw_only=True)
class CheckGraphFiles(BatchJob):
    """Write every line of the edge and name files that would fail a strict load to the table `output`."""

    edges: str
    names: str
    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        def read_malformed_lines(path: str, find_malformed) -> DataFrame:
            source = F.lit(PurePosixPath(path).stem).alias("source_table")
            return find_malformed(read_lines(spark, path)).select(source, "*")

        malformed = read_malformed_lines(
            self.edges, graph_files.malformed_edge_lines
        ).union(read_malformed_lines(self.names, graph_files.malformed_name_lines))
        malformed, observation = observe(malformed, n_lines=F.count("*"))
        quarantine = write_table(malformed, self.output)
        self.echo(
            f"Set {observation.get['n_lines']} malformed lines aside in {self.output}"
        )
        return quarantine


@dataclass(frozen=True, kw_only=True)
class TrianglesByName(BatchJob):
    """Count triangles per user and write one `(name,count)` line per name to the directory `output`.

    Malformed lines from either input are written to the table `rejects`; with `strict`, they also fail the job.
    """

    edges: str
    names: str
    output: str
    rejects: str
    strict: bool = False

    def run(self, spark: SparkSession) -> DataFrame:
        filesystem.raise_if_exists(spark, self.output)
        validation_job = CheckGraphFiles(
            edges=self.edges, names=self.names, output=self.rejects, echo=self.echo
        )
        if self.strict:
            graph_files.raise_if_malformed(validation_job.run(spark))
            return self._count(spark)
        return run_concurrently(
            spark, lambda: self._count(spark), lambda: validation_job.run(spark)
        )[0]

    def _count(self, spark: SparkSession) -> DataFrame:
        edges = graph_files.parse_edges(read_lines(spark, self.edges))
        pairs = checkpoint(edges.select(*order_endpoints()).distinct())
        counts = triangles.count_triangles_per_vertex(
            get_vertex_ids(pairs.toDF("src", "dst")), pairs.filter("low < high")
        )
        named_counts = checkpoint(
            triangles.join_names(
                graph_files.parse_names(read_lines(spark, self.names)), counts
            )
        )
        release(pairs)
        write_lines(
            named_counts, format_tuple(F.col("name"), F.col("triangles")), self.output
        )
        return named_counts.withColumnRenamed("name", "user_name")


@dataclass(frozen=True, kw_only=True)
class PeopleJob(BatchJob):
    """Base class for jobs on the graph stored in the tables `people` and `relationships`."""

    people: str
    relationships: str

    def graph(self, spark: SparkSession) -> PropertyGraph:
        return graph_files.read_people_graph(spark, self.people, self.relationships)


@dataclass(frozen=True, kw_only=True)
class DescribeGraph(PeopleJob):
    """Write every relationship as a sentence, and list each person's neighbours.

    Writes `facts` (text), `neighbors` (either direction, with attributes) and `incoming_ids`
    under `output`. Both lists are paginated, so a hub's neighbours never have to fit in one row.
    """

    output: str

    def run(self, spark: SparkSession) -> DataFrame:
        graph = self.graph(spark).tidied()

        def write_facts(path: str) -> DataFrame:
            facts = checkpoint(people.describe_relationships(graph))
            facts.select(escape_line_breaks(F.col("fact"))).write.text(path)
            return facts

        with filesystem.new_output(spark, self.output) as output_dir:
            facts, *_ = run_concurrently(
                spark,
                lambda: write_facts(f"{output_dir}/facts"),
                lambda: graph.neighbor_pages("either").write.parquet(
                    f"{output_dir}/neighbors"
                ),
                lambda: graph.neighbor_pages("in", with_attributes=False).write.parquet(
                    f"{output_dir}/incoming_ids"
                ),
            )
        return facts


@dataclass(frozen=True, kw_only=True)
class CountVertices(PeopleJob):
    """Count the people whose position exactly matches `position`, and print the count."""

    position: str = "postdoc"

    def run(self, spark: SparkSession) -> DataFrame:
        counts = checkpoint(
            self.graph(spark).count_vertices(F.col("person_position") == self.position)
        )
        self.echo(f"Vertices {self.position} count: {counts.first().matching_vertices}")
        return counts


@dataclass(frozen=True, kw_only=True)
class PositionSubgraph(PeopleJob):
    """Save the subgraph induced by the people with the given `position`.

    Writes the tables `people` and `relationships` under `output`, with the schemas that these jobs read.
    """

    output: str
    position: str = "postdoc"

    def run(self, spark: SparkSession) -> DataFrame:
        subgraph = self.graph(spark).subgraph(F.col("person_position") == self.position)
        with filesystem.new_output(spark, self.output) as output_dir:
            run_concurrently(
                spark,
                lambda: subgraph.listed.withColumnRenamed(
                    "id", "person_id"
                ).write.parquet(f"{output_dir}/people"),
                lambda: subgraph.edges.toDF(
                    "src_id", "dst_id", "relation"
                ).write.parquet(f"{output_dir}/relationships"),
            )
        saved = graph_files.read_people_graph(
            spark, f"{self.output}/people", f"{self.output}/relationships"
        )
        return people.describe_relationships(saved).select(
            "src_id", "dst_id", "relation", "src_name", "dst_name"
        )
