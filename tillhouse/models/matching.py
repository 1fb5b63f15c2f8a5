"""Find accounts that probably belong to the same person (entity resolution).

A similar name alone is weak evidence because many people share a name, and a shared email may belong to a household.
Two accounts therefore match if, at any point in their histories, they had similar names plus one of these types of
evidence:

- `address`: a similar mailbox name (email local part) at a similar provider, ignoring case, accents, dots and a `+tag`;
- `mailbox_and_city`: a similar, non-generic mailbox name at any provider, and a similar city;
- `rare_name_in_city`: a similar city, where the city is so small and the name so rare that a chance match is unlikely.

Similarity is based on edit distance. Digits in mailbox names must match exactly, since people with the same name use
them to distinguish their addresses. A match's score is the name similarity multiplied by the strength of the evidence.

Blocking gives the same result as an all-pairs comparison of profiles while skipping pairs that cannot match. Similar
names are blocked on a shared deletion variant: the name with a few characters removed. Their profiles are compared if
the mailbox digits match or both are rare. Large blocks are salted to spread the comparisons across tasks. Profiles are
deduplicated first, so a profile shared by many accounts is compared only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.text import normalize_email, fold_case_and_accents
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import drop_null_rows, lookup_join
from tillhouse.operators.merge import greatest_per_key
from tillhouse.operators.partitioning import (
    repartition_by_keys,
    with_optimizer_barrier,
    repartition_if_small,
)
from tillhouse.sources.scratch import materialize

MIN_SCORE = 0.75
# A city counts as evidence if fewer than this many people with the name are expected there by chance. These matches
# are mostly correct as long as this threshold is well below the fraction of accounts that have a duplicate.
MAX_COINCIDENCE = 0.01

# Score for each evidence type when all its fields match exactly.
_EVIDENCE_WEIGHTS = {
    "address": 1.0,
    "mailbox_and_city": 0.95,
    "rare_name_in_city": 0.85,
}
# Names below this similarity are treated as different people, regardless of other evidence.
_MIN_NAME_SIMILARITY = 0.85
# Approximate number of names within one edit of a given name. A chance fuzzy match is this many times more likely.
_NEARBY_NAMES = 10
_GENERIC_MAILBOX_NAME_THRESHOLD = 10
# An edit in a longer string is penalised as much as one in a string of this length.
_SIMILARITY_LENGTH_CAP = 20
# Prefix length of a deletion variant used as its blocking key. A shorter one gives larger blocks but loses no matches.
_BLOCKING_KEY_LENGTH = 14
# Target number of profiles per salt bucket (`tile`). Affects only parallelism, not the result.
_TILE = 128
_PROFILE_FIELDS = ("words", "mailbox", "provider", "city")
_MATCH_FEATURES = (*_PROFILE_FIELDS, "by_chance", "is_generic")


def find_probable_duplicates(
    versions: DataFrame,
    min_score: float = MIN_SCORE,
    max_coincidence: float = MAX_COINCIDENCE,
) -> DataFrame:
    """Return one row per matched account with its best `score`, its `evidence` and latest `name`, `email` and `city`.

    `person_id` is the smallest id in the account's cluster of direct and transitive matches; `accounts` is its size.
    """
    account_profiles = materialize(_with_rarity(materialize(_build_profiles(versions))))
    profiles = materialize(_deduplicate_profiles(account_profiles))
    scored_pairs = _score_pairs(
        _candidates(profiles, min_score, max_coincidence), max_coincidence
    )
    links = materialize(
        _build_account_links(
            materialize(scored_pairs.where(col("score") >= min_score).distinct()),
            account_profiles,
            profiles,
        )
    )

    roots = connected_components(links, "one", "other").withColumnRenamed(
        "node", "customer_id"
    )
    evidence = array_join(sort_array(collect_set("evidence")), ", ")
    matched_accounts = materialize(
        links.withColumn("customer_id", explode(array("one", "other")))
        .groupBy("customer_id")
        .agg(F.round(F.max("score"), 3).alias("score"), evidence.alias("evidence"))
        .join(roots, "customer_id", "left")
        .withColumn("person_id", coalesce("root", "customer_id"))
    )
    cluster_sizes = matched_accounts.groupBy("person_id").agg(
        count("*").alias("accounts")
    )
    matched_versions = lookup_join(
        versions, matched_accounts, ["customer_id"], "left_semi"
    )
    latest_versions = greatest_per_key(
        matched_versions, ["customer_id"], ["start_date", "name", "email", "city"]
    )
    return (
        lookup_join(matched_accounts, cluster_sizes, ["person_id"])
        .join(latest_versions, "customer_id")
        .select(
            "person_id",
            "accounts",
            "customer_id",
            "score",
            "evidence",
            "name",
            "email",
            "city",
        )
    )


def _build_profiles(versions: DataFrame) -> DataFrame:
    """Return the distinct combinations of normalised name, email and city in each account's history."""
    words = regexp_extract_all(
        regexp_replace(fold_case_and_accents(col("name")), "['’]", ""),
        lit(r"[\p{L}\p{M}\p{N}]+"),
        0,
    )
    local_part = substring_index(substring_index("address", "@", 1), "+", 1)
    return (
        repartition_if_small(drop_null_rows(versions, ["customer_id", "name"]))
        .select(
            "customer_id",
            "city",
            with_optimizer_barrier(words).alias("words"),
            fold_case_and_accents(normalize_email("email")).alias("address"),
        )
        .where(size("words") > 0)
        .select(
            "customer_id",
            "words",
            nullif(replace(local_part, lit(".")), lit("")).alias("mailbox"),
            substring_index("address", "@", -1).alias("provider"),
            nullif(fold_case_and_accents(trim("city")), lit("")).alias("city"),
        )
        .distinct()
    )


def _with_rarity(profiles: DataFrame) -> DataFrame:
    """Add `by_chance`: the expected number of profiles with this first name, last name and city, assuming independence.

    Also add `is_generic`, which flags mailbox names such as `info` that are used by people with many different names.
    """
    total = profiles.count()
    with_name_parts = profiles.withColumns(
        {"first_word": col("words")[0], "last_word": element_at("words", -1)}
    )
    rarity_df = with_name_parts.withColumn("by_chance", when(size("words") > 1, total))
    for field in ("first_word", "last_word", "city"):
        rarity_df = lookup_join(
            rarity_df, with_name_parts.groupBy(field).count(), [field]
        )
        rarity_df = rarity_df.withColumn(
            "by_chance", col("by_chance") * (col("count") / total)
        ).drop("count")
    names_per_mailbox = profiles.groupBy("mailbox").agg(
        count_distinct("words").alias("names")
    )
    return lookup_join(
        rarity_df,
        names_per_mailbox.where(col("names") >= _GENERIC_MAILBOX_NAME_THRESHOLD),
        ["mailbox"],
    ).select(
        *profiles.columns,
        coalesce("by_chance", lit(float("inf"))).alias("by_chance"),
        col("names").isNotNull().alias("is_generic"),
    )


def _deduplicate_profiles(account_profiles: DataFrame) -> DataFrame:
    """Return each distinct profile with a `profile` id and its lowest (`first`) and highest (`last`) account ids."""
    account_id_bounds = F.min("customer_id").alias("first"), F.max("customer_id").alias(
        "last"
    )
    return (
        account_profiles.groupBy(*_MATCH_FEATURES)
        .agg(*account_id_bounds)
        .withColumn("profile", monotonically_increasing_id())
    )


def _token_sort_key(words: Column) -> Column:
    return array_join(sort_array(words), "")


def _first_and_last_words(words: Column) -> Column:
    return when(size(words) > 2, array(words[0], element_at(words, -1))).otherwise(
        words
    )


def _extract_digits(mailbox: Column) -> Column:
    return regexp_replace(mailbox, r"\D", "")


def _max_edit_distance(length: int) -> int:
    """Return the largest edit distance at which a name of this length still meets the similarity threshold."""
    return sum(
        1 - edits / length >= _MIN_NAME_SIMILARITY for edits in range(1, length + 1)
    )


def _name_prefixes(words: Column) -> Column:
    """Return the prefix needed for blocking (`text`) and the maximum `edits` for each spelling of a name."""
    max_edits_by_length = lit(
        [_max_edit_distance(length) for length in range(_SIMILARITY_LENGTH_CAP + 1)]
    )

    def build_prefix(spelling: Column) -> Column:
        max_edits = max_edits_by_length[
            least(F.length(spelling), lit(_SIMILARITY_LENGTH_CAP))
        ]
        return struct(
            left(spelling, max_edits + _BLOCKING_KEY_LENGTH).alias("text"),
            max_edits.alias("edits"),
        )

    spellings = array(
        array_join(words, ""),
        _token_sort_key(words),
        _token_sort_key(_first_and_last_words(words)),
    )
    return array_distinct(transform(spellings, build_prefix))


def _generate_blocking_keys(prefixes: DataFrame) -> DataFrame:
    """Generate the blocking keys (`block`) for each name prefix (`head`). Similar names share at least one key.

    Deleting the characters where two names differ gives a common variant. A sorted-character key covers transpositions.
    """
    text = col("text")
    variants = repartition_by_keys(prefixes, "head").withColumn("place", lit(1))
    # A deletion at this position leaves the blocking key unchanged.
    noop_position = least(F.length(text), lit(_BLOCKING_KEY_LENGTH)) + 1
    for num_deletions in range(_max_edit_distance(_SIMILARITY_LENGTH_CAP)):
        start = when(
            col("edits") > num_deletions, least("place", noop_position)
        ).otherwise(noop_position)
        variants = variants.withColumn("place", explode(sequence(start, noop_position)))
        variants = variants.withColumn("text", overlay(text, lit(""), "place", 1))
    sorted_char_keys = prefixes.select("head", xxhash64(sort_array(split(text, ""))))
    return variants.select(
        "head", xxhash64(left(text, lit(_BLOCKING_KEY_LENGTH))).alias("block")
    ).union(sorted_char_keys)


def _find_candidate_prefix_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each prefix hash (`head`) with itself and every greater hash that shares a blocking key, as `partner`."""
    keys_with_block_size = _generate_blocking_keys(prefixes).withColumn(
        "size", count("*").over(Window.partitionBy("block"))
    )
    shared_keys = materialize(
        keys_with_block_size.where("size > 1").select("block", "head").distinct()
    )
    pairs = shared_keys.join(shared_keys.toDF("block", "partner"), "block").where(
        "head < partner"
    )
    return (
        pairs.select("head", "partner")
        .distinct()
        .union(prefixes.select("head", "head"))
    )


def _candidates(
    profiles: DataFrame, min_score: float, max_coincidence: float
) -> DataFrame:
    """Return every profile pair (`a`, `b`) that could reach `min_score`, possibly with duplicates.

    A profile shared by multiple accounts is also paired with itself.
    """
    rare_key = when(col("by_chance") < max_coincidence, "rare")
    # Profiles with no evidence key (`clue`) in common score zero.
    evidence_keys = (
        array_compact(array(_extract_digits(col("mailbox")), rare_key))
        if min_score > 0
        else array(lit(""))
    )
    profile_struct = struct(*profiles.columns).alias("member")
    keyed_profiles = materialize(
        repartition_if_small(profiles)
        .withColumn("clue", explode(evidence_keys))
        .select(profile_struct, "clue", inline(_name_prefixes(col("words"))))
        .withColumn("head", xxhash64("text", "edits"))
    )
    prefix_pairs = materialize(
        _find_candidate_prefix_pairs(
            materialize(keyed_profiles.select("head", "text", "edits").distinct())
        )
    )
    left_df = keyed_profiles.join(prefix_pairs, "head").select(
        xxhash64("partner", "clue").alias("crowd"),
        col("member").alias("a"),
        expr("head = partner AS is_home"),
    )
    right_df = keyed_profiles.select(
        xxhash64("head", "clue").alias("crowd"), col("member").alias("b")
    )
    pairs = _salted_join(left_df, right_df).where(
        "NOT is_home OR a.profile <= b.profile"
    )
    return pairs.where("a.first != b.last OR a.last != b.first").select("a", "b")


def _salted_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join on `crowd` and a salt (`tile`). Each right row gets one salt; left rows are replicated across all salts."""
    salt_counts = materialize(
        right_df.groupBy("crowd").agg(ceil(count("*") / _TILE).alias("tiles"))
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = lookup_join(df, salt_counts, ["crowd"], "inner")
        return repartition_by_keys(
            with_salt_counts.select(*df.columns, salt.alias("tile")), "crowd", "tile"
        )

    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    hashed_salt = pmod(xxhash64("b.profile"), "tiles")
    return salt_and_repartition(left_df, all_salts).join(
        salt_and_repartition(right_df, hashed_salt), ["crowd", "tile"]
    )


def _edit_similarity(one: Column, other: Column) -> Column:
    """Return edit similarity from 0 to 1, counting insertions, deletions, substitutions or a single transposition."""
    length = least(
        greatest(F.length(one), F.length(other), lit(1)), lit(_SIMILARITY_LENGTH_CAP)
    )
    distance = levenshtein(one, other, _SIMILARITY_LENGTH_CAP)
    is_transposition = (distance == 2) & (
        sort_array(split(one, "")) == sort_array(split(other, ""))
    )
    return (
        when(is_transposition, 1 - 1 / length)
        .when(distance >= 0, 1 - distance / length)
        .otherwise(0.0)
    )


def _name_similarity(one: Column, other: Column) -> Column:
    """Return name similarity over all words, in any order. Middle names are ignored only if one name has none."""
    first_last_similarity = _edit_similarity(
        _token_sort_key(_first_and_last_words(one)),
        _token_sort_key(_first_and_last_words(other)),
    )
    return greatest(
        _edit_similarity(array_join(one, ""), array_join(other, "")),
        _edit_similarity(_token_sort_key(one), _token_sort_key(other)),
        when(least(size(one), size(other)) == 2, first_last_similarity),
    )


def _score_pairs(pairs: DataFrame, max_coincidence: float) -> DataFrame:
    """Score pairs with similar names, returning profile ids `one` and `other`, the best `evidence` and its `score`."""
    a, b = col("a"), col("b")
    same_digits = _extract_digits(a["mailbox"]) == _extract_digits(b["mailbox"])
    similarities = struct(
        _name_similarity(a["words"], b["words"]).alias("name"),
        when(same_digits, _edit_similarity(a["mailbox"], b["mailbox"]))
        .otherwise(0.0)
        .alias("mailbox"),
        *(
            _edit_similarity(a[field], b[field]).alias(field)
            for field in ("provider", "city")
        ),
    )
    name_sim, mailbox_sim, provider_sim, city_sim = map(
        col, ("name", "mailbox", "provider", "city")
    )
    expected_chance_matches = greatest(a["by_chance"], b["by_chance"]) * when(
        name_sim < 1, _NEARBY_NAMES
    ).otherwise(1)
    similarity_by_evidence = {
        "address": mailbox_sim * provider_sim,
        "mailbox_and_city": when(
            ~a["is_generic"] & ~b["is_generic"], mailbox_sim * city_sim
        ),
        "rare_name_in_city": when(expected_chance_matches < max_coincidence, city_sim),
    }
    evidence_scores = (
        struct(
            (name_sim * similarity_by_evidence[evidence] * weight).alias("score"),
            lit(evidence).alias("evidence"),
        )
        for evidence, weight in _EVIDENCE_WEIGHTS.items()
    )
    return (
        pairs.select("a", "b", inline(array(similarities)))
        .where(name_sim >= _MIN_NAME_SIMILARITY)
        .select(
            a["profile"].alias("one"),
            b["profile"].alias("other"),
            inline(array(greatest(*evidence_scores))),
        )
    )


def _build_account_links(
    matches: DataFrame, account_profiles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Convert profile matches into links between accounts `one` and `other`, with the `evidence` and its `score`.

    Every account of one profile matches every account of the other equally. Linking only to the lowest account id (or
    the highest, to avoid a self-link) therefore gives the same clusters, scores and evidence as linking to all of them.
    """
    symmetric_matches = matches.union(
        matches.select("other", "one", "score", "evidence")
    )
    targets = lookup_join(
        symmetric_matches,
        profiles.select(col("profile").alias("other"), "first", "last"),
        ["other"],
        "inner",
    )
    sources = lookup_join(
        account_profiles,
        profiles.select(*_PROFILE_FIELDS, col("profile").alias("one")),
        _PROFILE_FIELDS,
        "inner",
        null_safe=True,
    )
    return (
        sources.join(targets, "one")
        .selectExpr(
            "customer_id AS one",
            "if(first = customer_id, last, first) AS other",
            "score",
            "evidence",
        )
        .where("one != other")
    )
