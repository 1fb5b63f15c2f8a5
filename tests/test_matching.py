"""Check fuzzy matching against an all-pairs comparison, even when many accounts share a name. Accounts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from string import ascii_lowercase

import pytest

from tests.support import day, create_df, version
from tillhouse import schemas
from tillhouse.models import matching


@cache
def similarity(one, other):
    if one is None or other is None:
        return 0.0
    row = range(len(other) + 1)
    for i, char in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    edit_distance = 1 if row[-1] == 2 and sorted(one) == sorted(other) else row[-1]
    return max(0.0, 1 - edit_distance / min(max(len(one), len(other)), 20))


def name_similarity(one, other):
    variants = [(one, other), (sorted(one), sorted(other))]
    if min(len(one), len(other)) == 2:
        variants.append((sorted([one[0], one[-1]]), sorted([other[0], other[-1]])))
    return max(similarity("".join(a), "".join(b)) for a, b in variants)


def brute_force_matches(accounts, min_score, max_coincidence):
    """Compare all pairs and return (person ID, score, evidence) for each matched customer ID."""
    profiles = set()
    for customer_id, name, email, city in accounts:
        mailbox, domain = email.split("@") if email else (None, None)
        profiles.add(
            (
                customer_id,
                tuple(name.lower().split()),
                mailbox and mailbox.replace(".", ""),
                domain,
                city.lower(),
            )
        )
    first_name_counts, last_name_counts, city_counts = map(
        Counter,
        zip(*((tokens[0], tokens[-1], city) for _, tokens, *_, city in profiles)),
    )
    names_per_mailbox = Counter(
        mailbox for _, mailbox in {profile[1:3] for profile in profiles}
    )

    def estimate_chance_matches(profile):
        _, tokens, *_, city = profile
        return (
            first_name_counts[tokens[0]]
            * last_name_counts[tokens[-1]]
            * city_counts[city]
            / len(profiles) ** 2
            if tokens[1:]
            else float("inf")
        )

    links, person_ids = defaultdict(list), {
        customer_id: customer_id for customer_id, *_ in profiles
    }
    for a, b in combinations(profiles, 2):
        if a[0] == b[0] or (name := name_similarity(a[1], b[1])) < 0.85:
            continue
        mailbox, domain, city = map(similarity, a[2:], b[2:])
        mailbox *= re.findall(r"\d", a[2] or "") == re.findall(r"\d", b[2] or "")
        rule_scores = [(name * (mailbox * domain), "address")]
        if not any(
            local_part and names_per_mailbox[local_part] >= 10
            for local_part in (a[2], b[2])
        ):
            rule_scores.append((name * (mailbox * city) * 0.95, "mailbox_and_city"))
        if (
            max(estimate_chance_matches(a), estimate_chance_matches(b))
            * (10 if name < 1 else 1)
            < max_coincidence
        ):
            rule_scores.append((name * city * 0.85, "rare_name_in_city"))
        if max(rule_scores)[0] >= min_score:
            min_id, max_id = sorted([person_ids[a[0]], person_ids[b[0]]])
            person_ids = {
                customer_id: min_id if person_id == max_id else person_id
                for customer_id, person_id in person_ids.items()
            }
            for customer_id in (a[0], b[0]):
                links[customer_id].append(max(rule_scores))
    return {
        customer_id: (
            person_ids[customer_id],
            pytest.approx(max(matches)[0], abs=6e-4),
            ", ".join(sorted({rule for _, rule in matches})),
        )
        for customer_id, matches in links.items()
    }


def match_and_verify_accounts(
    spark,
    accounts,
    min_score=matching.MIN_SCORE,
    max_coincidence=matching.MAX_COINCIDENCE,
):
    """Run matching, verify the full result against brute force, and return each matched customer's person ID."""
    rows = [
        version(customer_id, day(1), city=city, email=email, name=name)
        for customer_id, name, email, city in accounts
    ]
    matches_df = matching.find_probable_duplicates(
        create_df(spark, schemas.DIM_CUSTOMERS, rows), min_score, max_coincidence
    )
    actual = {
        row.customer_id: (row.person_id, row.score, row.evidence)
        for row in matches_df.collect()
    }
    assert actual == brute_force_matches(accounts, min_score, max_coincidence)
    return {customer_id: person_id for customer_id, (person_id, *_) in actual.items()}


def random_word(rng, length=9):
    return "".join(rng.choices(ascii_lowercase, k=length))


def test_rare_name_in_city_matches_across_many_accounts_and_historical_emails(spark):
    rng = random.Random(1)
    accounts = [
        (i, "Ysolde Vantreck", f"u{i}@example.com" if i % 2 else None, "Cville")
        for i in range(17)
    ]
    accounts += [
        (20, "Mira Holloway", f"m{i}@example.com", "Dville") for i in range(17)
    ]
    accounts += [(21, "Mira Holloway", None, "Dville")]
    accounts += [(i, random_word(rng, 2), None, "Aville") for i in range(100, 900)]
    assert match_and_verify_accounts(spark, accounts) == dict.fromkeys(range(17), 0) | {
        20: 20,
        21: 20,
    }


def test_matches_typos_in_name_and_mailbox_among_same_name_accounts(spark):
    accounts = [
        (i, "John Smith", f"john.smith{i}@example.com", "Leeds")
        for i in (*range(20), 77)
    ]
    assert match_and_verify_accounts(
        spark, [*accounts, (78, "Jon Smith", "jon.smith77@example.com", "Leeds")]
    ) == {77: 77, 78: 77}


def test_matches_pair_in_large_mailbox_block_when_neither_matches_first_account(spark):
    rng = random.Random(3)
    accounts = [
        (i, "John Smith", f"johnsmith@{random_word(rng)}.test", random_word(rng))
        for i in range(15)
    ]
    accounts += [(20, "John Smith", "johnsmith@example.com", "Leeds")]
    accounts += [(21, "Jon Smith", "johnsmith@example.com", "York")]
    assert match_and_verify_accounts(spark, accounts) == {20: 20, 21: 20}


def test_accounts_sharing_a_profile_get_best_score_and_all_evidence(spark):
    accounts = [
        (i, "John Smith", "johnsmith@example.com", "Leeds") for i in range(1, 40)
    ]
    accounts += [
        (1, "John Smith", "johnsmith@mail.test", "Leeds"),
        (0, "Jon Smith", "johnsmith@example.com", "York"),
    ]
    assert match_and_verify_accounts(spark, accounts) == dict.fromkeys(range(40), 0)


@pytest.mark.parametrize(
    ("min_score", "max_coincidence"), [(0.75, 0.01), (0.6, 0.5), (0, 0.01)]
)
def test_matches_typos_in_every_field_for_short_and_long_names(
    spark, monkeypatch, min_score, max_coincidence
):
    monkeypatch.setattr(matching, "_TILE", 4, raising=False)
    rng = random.Random(2)

    def add_typos(text, max_typos):
        chars = list(text)
        for _ in range(rng.randint(0, max_typos)):
            i, j = rng.sample(range(len(chars)), 2)
            if rng.random() < 0.25:
                chars[i], chars[j] = chars[j], chars[i]
            else:
                chars[i : i + 1] = rng.choice(["", "x", f"x{chars[i]}"])
        return "".join(chars)

    accounts = []
    for person_index, length in enumerate([*range(1, 19), 26]):
        tokens = [random_word(rng, 4), random_word(rng, length)]
        mailbox = random_word(rng)
        city = random_word(rng, 12)
        for variant_index in range(40 if person_index == 6 else 7):
            name = " ".join(
                rng.choice(
                    [tokens, tokens, tokens[::-1], [tokens[0], "lee", tokens[1]]]
                )
            )
            digits = rng.choice(["", "", "7"])
            domain = rng.choice(["a.test", "example.com"])
            email = f"{add_typos(mailbox, 1)}{digits}@{add_typos(domain, 1)}"
            accounts.append(
                (
                    100 * person_index + max(variant_index, 1),
                    add_typos(name, 3),
                    email,
                    add_typos(city, 1),
                )
            )
    assert (
        len(match_and_verify_accounts(spark, accounts, min_score, max_coincidence)) > 30
    )
