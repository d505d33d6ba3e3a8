"""Fuzzy full-name search that tolerates typos and ignores word order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, desc

from trustlake.functions.names import sound_codes, standard_name
from trustlake.functions.similarity import name_similarity
from trustlake.operators.fuzzy import find_similar_name_pairs
from trustlake.operators.groups import top_n_per_group
from trustlake.operators.joins import salted_join


def suggest_entities(
    records: DataFrame, requests: DataFrame, minimum: float = 0.85, count: int = 3
) -> DataFrame:
    """Return up to ``count`` entities per request with a phonetic name match and similarity of at least ``minimum``.

    Each distinct (term, name) pair is compared once. Common names are pruned to the entities that can rank in the
    top ``count``.
    """
    normalized_requests = requests.select(
        "request_id", standard_name("term").alias("term")
    ).filter("term != ''")
    entities_by_name = top_n_per_group(
        records.select("name_std", "entity_id").distinct(),
        ["name_std"],
        ["entity_id"],
        count,
    )
    scores = (
        find_similar_name_pairs(
            normalized_requests, records, "term", "name_std", minimum
        )
        .filter(arrays_overlap(sound_codes("term"), sound_codes("name_std")))
        .join(entities_by_name, "name_std")
        .groupBy("term", "entity_id")
        .agg(F.max(name_similarity("term", "name_std")).alias("name_sim"))
    )
    suggestions = top_n_per_group(
        scores, ["term"], [desc("name_sim"), "entity_id"], count
    )
    return salted_join(normalized_requests, suggestions, ["term"]).select(
        "request_id", "position", "entity_id", "name_sim"
    )
