"""Party-resolution jobs over the party-name tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import parties as ops
from docketlake.operators.cases import latest_cases
from docketlake.session import new_run_dir
from docketlake.sources.sinks import save_table
from docketlake.sources.tables import read_table


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "party_tallies")


def _merged(spark: SparkSession, data_dir: str, stopwords: bool = False, abbreviations: bool = False,
            remove_digits: bool = True) -> DataFrame:
    keyed = ops.with_name_key(_tallies(spark, data_dir), stopwords, abbreviations, remove_digits)
    return ops.merge_exact_names(keyed)


def normalize_names(spark: SparkSession, data_dir: str, remove_digits: bool = True) -> DataFrame:
    """Normalized party names for matching."""
    return ops.normalize_names(_tallies(spark, data_dir), remove_digits)


def rewrite_tokens(spark: SparkSession, data_dir: str, stopwords: bool = True, abbreviations: bool = True,
                   remove_digits: bool = True) -> DataFrame:
    """Normalized names with stopwords dropped and long words abbreviated."""
    return ops.rewrite_name_tokens(_tallies(spark, data_dir), stopwords, abbreviations, remove_digits)


def merge_exact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tallies collapsed per matching key, counts summed."""
    return _merged(spark, data_dir)


def name_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking position of each merged name."""
    return ops.name_positions(_merged(spark, data_dir))


def position_band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs within the position band."""
    return ops.position_band_pairs(ops.name_positions(_merged(spark, data_dir)))


def similarity_pairs_indel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band pairs with an indel ratio of at least 80."""
    return ops.similarity_pairs_indel(ops.near_candidates(ops.name_positions(_merged(spark, data_dir))))


def similarity_pairs_ratcliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band pairs with a gestalt ratio of at least 0.8."""
    return ops.similarity_pairs_ratcliff(ops.near_candidates(ops.name_positions(_merged(spark, data_dir))))


def resolve(spark: SparkSession, data_dir: str, algorithm: str = "seq", stopwords: bool = False,
            abbreviations: bool = False, remove_digits: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merged names (checkpointed, as every later step reads them), match edges and the
    leader assignment."""
    merged = _merged(spark, data_dir, stopwords, abbreviations, remove_digits).checkpoint(eager=True)
    edges = ops.matching_pairs(ops.near_candidates(ops.name_positions(merged)), algorithm)
    assignment = ops.leader_clusters(merged, edges).checkpoint(eager=True)
    return merged, edges, assignment


def leader_clusters(spark: SparkSession, data_dir: str, algorithm: str = "seq") -> DataFrame:
    """Every merged name with its leader under the greedy rule."""
    return resolve(spark, data_dir, algorithm)[2]


def cluster_profiles(spark: SparkSession, data_dir: str, algorithm: str = "seq") -> DataFrame:
    """Resolved parties, saved as the catalog table ``resolved_parties``."""
    merged, _, assignment = resolve(spark, data_dir, algorithm)
    profiles = ops.cluster_profiles(merged, assignment)
    return save_table(spark, profiles, "resolved_parties", new_run_dir(spark, "cluster_profiles") + "/table")


def resolution_stats(spark: SparkSession, data_dir: str, algorithm: str = "seq") -> DataFrame:
    """Counts describing one resolution run."""
    merged, _, assignment = resolve(spark, data_dir, algorithm)
    return ops.resolution_stats(_tallies(spark, data_dir), merged, assignment)


def resolve_parties(spark: SparkSession, data_dir: str, algorithm: str = "seq", stopwords: bool = False,
                    abbreviations: bool = False, remove_digits: bool = True) -> DataFrame:
    """The whole resolution: tallies to resolved parties, saved as ``resolved_parties``.

    Options choose the scorer ('seq' or 'levenshtein') and which rewrites build the
    matching key. Every named tally row takes part; nothing is capped.
    """
    merged, _, assignment = resolve(spark, data_dir, algorithm, stopwords, abbreviations, remove_digits)
    profiles = ops.cluster_profiles(merged, assignment)
    return save_table(spark, profiles, "resolved_parties", new_run_dir(spark, "resolve_parties") + "/table")


def approx_party_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate candidate name pairs by MinHash hashing (opt-in, may miss matches)."""
    return ops.approx_party_matches(_merged(spark, data_dir))


def resolved_party_case_links(spark: SparkSession, data_dir: str, algorithm: str = "seq") -> DataFrame:
    """Every case party with the party it resolves to, spelling variants together.

    The names of the tallies keep the leaders they have without the case parties, as names
    that only case parties have come after them.
    """
    parties = ops.with_name_key(read_table(spark, data_dir, "case_parties").select(*ops.PARTY_KEY).distinct())
    names = ops.name_order(_merged(spark, data_dir), parties).checkpoint(eager=True)
    nodes = names.select(F.col("node").alias("ord"), "name_key")
    return ops.link_parties(parties, names, ops.match_in_turns(nodes, algorithm))


def resolved_party_caseloads(spark: SparkSession, data_dir: str, algorithm: str = "seq") -> DataFrame:
    """Case counts, places and filing span of every resolved party, ranked."""
    links = resolved_party_case_links(spark, data_dir, algorithm).checkpoint(eager=True)
    current = latest_cases(read_table(spark, data_dir, "court_cases"), ["state", "county", "clean_case_type", "date_filed"])
    return ops.resolved_party_caseloads(links, current)
