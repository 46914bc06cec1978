"""Unsupervised record linkage: identify customer records that belong to the same person.

Records sharing a customer ID form one *party*, which covers that ID's name and address changes. Two
parties are a candidate pair if any of their names match, exactly or up to a typo, within a blocking
*scope*: the same address, the same postal code, or the whole dataset.

Each match is scored by comparing two hypotheses: coincidence and duplicate registration.
Coincidental matches are more likely for common name tokens and larger blocks. The duplicate rate
for each match type is estimated from the data by expectation maximisation (EM). As a result, a
rare name at an address with few parties is linked, while a common name in a large town is not.
Likely links are then clustered using connected components.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import fold_spelling
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.ordered import number_rows
from starloom.operators.shapes import explode_variants
from starloom.operators.similarity import find_similar_pairs
from starloom.runtime import materialize

_BLOCKING_KEYS = ["scope", "place"]

# Ratio of coincidental fuzzy matches to exact ones. A typo can turn a short name into another real
# name, so the ratio grows with each character that the unedited part is below _TELLING_CHARACTERS.
_MAX_MATCHES_PER_NAME = 20
_TELLING_CHARACTERS, _NAMES_PER_CHARACTER = 6, 3

_INITIAL_DUPLICATE_RATE = 0.01
_EM_STEPS = 100


def normalize_name(name: Column | str) -> Column:
    """Normalize case and whitespace, strip any care-of suffix, and reorder ``Last, First``."""
    cleaned = F.regexp_replace(fold_spelling(name), r"(?s) c/o .*", "")
    return F.nullif(
        F.regexp_replace(cleaned, r"\A([^,]+?) ?, ?([^,]+)\z", "$2 $1"), F.lit("")
    )


def link_records(records: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``person_id`` and ``link_probability`` to customer records.

    ``records`` has ``customer_id``, ``full_name``, ``address_line1`` and ``postal_code``.
    ``link_probability`` is the highest match probability between the record's party and any other,
    or null if no match reaches ``threshold``.
    """
    party_records, party_count = _assign_party_ids(records)
    occurrences = materialize(_get_name_occurrences(party_records))
    candidates = materialize(_candidates(occurrences, party_count))
    links = materialize(
        _with_match_probability(candidates, party_count).filter(F.col("p") >= threshold)
    )

    components = connected_components(links, "party", "partner").withColumnRenamed(
        "node", "party"
    )
    endpoints = links.select(F.explode(F.array("party", "partner")).alias("party"), "p")
    max_probabilities = endpoints.groupBy("party").agg(
        F.max("p").alias("link_probability")
    )
    person_id = F.coalesce("component", "party").alias("person_id")
    linked = lookup(party_records, components.join(max_probabilities, "party"), "party")
    return linked.select(*records.columns, person_id, "link_probability")


def _assign_party_ids(records: DataFrame) -> tuple[DataFrame, int]:
    """Assign and count party IDs. Records with no customer ID group by exact name and address."""
    fallback_key = F.to_json(F.struct("full_name", "address_line1", "postal_code"))
    keyed = records.withColumn(
        "_details", F.when(F.col("customer_id").isNull(), fallback_key)
    )
    party_keys = ["_details", "customer_id"]
    parties, party_count = number_rows(
        keyed.select(*party_keys).distinct(), party_keys, "party"
    )
    return (
        materialize(lookup(keyed, parties, null_safe=party_keys).drop("_details")),
        party_count,
    )


def _get_name_occurrences(records: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``party``, ``name``, ``scope`` and ``place``."""
    address, postal_code = (
        F.nullif(fold_spelling(column), F.lit(""))
        for column in ("address_line1", "postal_code")
    )
    full_address = F.when(address.isNotNull(), F.concat_ws("\n", address, postal_code))
    scopes = explode_variants(
        {"scope": F.lit("address"), "place": full_address},
        {"scope": F.lit("postal_code"), "place": postal_code},
        {"scope": F.lit("anywhere"), "place": F.lit("")},
    )
    return (
        records.select("party", normalize_name("full_name").alias("name"), scopes)
        .dropna()
        .distinct()
    )


def _estimate_name_frequencies(occurrences: DataFrame, party_count: int) -> DataFrame:
    """Estimate the ``share`` of parties with each name, assuming its tokens are independent."""
    name_counts = (
        occurrences.filter(F.col("scope") == "anywhere").groupBy("name").count()
    )
    tokens = name_counts.withColumn(
        "word", F.explode(F.array_distinct(F.split("name", " ")))
    )
    token_frequencies = tokens.groupBy("word").agg(
        (F.sum("count") / party_count).alias("share")
    )
    name_frequency = F.product(F.least("share", F.lit(1.0))).alias("share")
    return lookup(tokens, token_frequencies, "word").groupBy("name").agg(name_frequency)


def _find_candidate_pairs(occurrences: DataFrame) -> DataFrame:
    """Find ``party``/``partner`` pairs in a block whose names are within a small edit ``distance``.

    Parties sharing a name within a block are paired with the lowest party ID rather than with each
    other, so the number of pairs grows linearly.
    """
    representatives = occurrences.groupBy(*_BLOCKING_KEYS, "name").agg(
        F.min("party").alias("partner")
    )
    exact_matches = lookup(
        occurrences, representatives, [*_BLOCKING_KEYS, "name"]
    ).withColumn("distance", F.lit(0))

    similar_names = find_similar_pairs(
        occurrences.filter(F.col("scope") != "anywhere"), _BLOCKING_KEYS, "name"
    )
    with_partner = lookup(
        similar_names.withColumnRenamed("one", "name"),
        representatives,
        [*_BLOCKING_KEYS, "name"],
    )
    other_representatives = representatives.withColumnsRenamed(
        {"name": "other", "partner": "party"}
    )
    fuzzy_matches = lookup(
        with_partner, other_representatives, [*_BLOCKING_KEYS, "other"]
    )
    return exact_matches.unionByName(
        fuzzy_matches.select(*exact_matches.columns)
    ).filter(F.col("party") != F.col("partner"))


def _candidates(occurrences: DataFrame, party_count: int) -> DataFrame:
    """Return each pair's best match type (``kind``) and its coincidental match rate (``chance``)."""
    block_sizes = occurrences.groupBy(*_BLOCKING_KEYS).agg(
        (F.count_distinct("party") - 1).alias("others")
    )
    pairs = lookup(_find_candidate_pairs(occurrences), block_sizes, _BLOCKING_KEYS)
    is_fuzzy = F.col("distance") > 0
    length_deficit = F.greatest(
        _TELLING_CHARACTERS - F.length("name") + F.col("distance"), F.lit(0)
    )
    fuzzy_penalty = F.when(
        is_fuzzy, _MAX_MATCHES_PER_NAME * _NAMES_PER_CHARACTER**length_deficit
    ).otherwise(1)
    evidence = F.struct(
        (F.col("share") * F.col("others") * fuzzy_penalty).alias("chance"),
        F.concat_ws(" ", "scope", F.when(is_fuzzy, "close")).alias("kind"),
    )
    pair_columns = "party", "partner"
    return (
        lookup(pairs, _estimate_name_frequencies(occurrences, party_count), "name")
        .groupBy(
            F.greatest(*pair_columns).alias("party"),
            F.least(*pair_columns).alias("partner"),
        )
        .agg(F.min(evidence).alias("evidence"))
        .select(*pair_columns, "evidence.*")
    )


def _with_match_probability(candidates: DataFrame, party_count: int) -> DataFrame:
    """Estimate the duplicate rate per party for each match type, and add match probability ``p``.

    The rates are fitted on a histogram of ``chance`` bucketed by powers of two, which has at most a
    few hundred rows regardless of the number of candidates.
    """
    bucket = F.round(F.log2(F.greatest("chance", F.lit(2.0**-80)))).alias("power")
    histograms = defaultdict(list)
    for match_type, exponent, count in sorted(
        candidates.groupBy("kind", bucket).count().collect()
    ):
        histograms[match_type].append((2.0**exponent, count))

    duplicate_rate = F.lit(0.0)
    for match_type, histogram in histograms.items():
        rate = _INITIAL_DUPLICATE_RATE
        for _ in range(_EM_STEPS):
            rate = (
                sum(count * rate / (rate + chance) for chance, count in histogram)
                / party_count
            )
        duplicate_rate = F.when(F.col("kind") == match_type, rate).otherwise(
            duplicate_rate
        )
    return candidates.withColumn(
        "p", F.try_divide(duplicate_rate, duplicate_rate + F.col("chance"))
    )
