"""Tests that compare the graph algorithms with brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from paymart.network import clusters, influence, queries, rings, tracing
from paymart.network.links import build_payment_links
from paymart.sources.snapshot import read_events
from paymart.storage.scratch import ScratchSpace
from tests.rows import at, make_event, make_df, collect_sorted

Edge = tuple[int, int]


def generate_mixed_graph() -> list[Edge]:
    """Generate a graph with a long chain, a long cycle, linked 2-cycles, a hub and random edges."""
    rng = random.Random(5)
    chain = list(pairwise(range(100, 160)))
    cycle = list(pairwise([*range(200, 240), 200]))
    linked_cycles = [
        edge
        for n in range(300, 320, 2)
        for edge in ((n, n + 1), (n + 1, n), (n + 1, n + 2))
    ]
    hub = [(2**62, spoke) for spoke in range(400, 500)] + [(450, 2**62)]
    return (
        chain
        + cycle
        + linked_cycles
        + hub
        + [tuple(rng.sample(range(1, 60), 2)) for _ in range(80)]
    )


def make_links_df(spark, edges: list[Edge]):
    payments = [
        make_event(f"op-{index}", "done", None, sender=sender, receiver=receiver)
        for index, (sender, receiver) in enumerate(edges)
    ]
    excluded_events = [
        make_event("to itself", "done", None, sender=900, receiver=900),
        make_event("no account", "done", None, sender=0, receiver=100),
        make_event("not completed", "blocked", None, sender=159, receiver=100),
    ]
    return build_payment_links(
        make_df(spark, payments + payments[:9] + excluded_events)
    )


def compute_reachability(edges: list[Edge]) -> dict[int, set[int]]:
    successors, reachable = defaultdict(set), {}
    for source, target in edges:
        successors[source].add(target)
    for start in {account for edge in edges for account in edge}:
        reachable[start], frontier = set(), {start}
        while frontier:
            reachable[start] |= frontier
            frontier = (
                set().union(*(successors[account] for account in frontier))
                - reachable[start]
            )
    return reachable


def compute_expected_rings(edges: list[Edge]) -> list[tuple]:
    reachable, rows = compute_reachability(edges), []
    for account, descendants in sorted(reachable.items()):
        component = {other for other in descendants if account in reachable[other]}
        if len(component) > 1:
            rows.append(
                (account, min(component), len(component), component == descendants)
            )
    return rows


@pytest.fixture
def saves(monkeypatch) -> list:
    """Record every intermediate result written by `ScratchSpace.save`."""
    saved_results = []
    original_save = ScratchSpace.save

    def recording_save(scratch, df, **metrics):
        saved_results.append(original_save(scratch, df, **metrics))
        return saved_results[-1]

    monkeypatch.setattr(ScratchSpace, "save", recording_save)
    return saved_results


def test_clusters_match_weakly_connected_components(spark):
    reachable = compute_reachability(
        generate_mixed_graph()
        + [(target, source) for source, target in generate_mixed_graph()]
    )
    expected = sorted(
        (account, min(component), len(component))
        for account, component in reachable.items()
    )
    assert (
        collect_sorted(
            clusters.account_clusters(make_links_df(spark, generate_mixed_graph()))
        )
        == expected
    )


def test_rings_match_strongly_connected_components(spark):
    assert collect_sorted(
        rings.payment_rings(make_links_df(spark, generate_mixed_graph()))
    ) == compute_expected_rings(generate_mixed_graph())


def test_long_cycle_converges_in_far_fewer_iterations_than_edges(spark, saves):
    cycle = list(pairwise([*range(1, 2001), 1]))
    actual = collect_sorted(rings.payment_rings(make_links_df(spark, cycle)))
    assert actual == [(account, 1, 2000, True) for account in range(1, 2001)]
    assert len(saves) < 60


def test_rings_match_reference_on_sample_data(spark, sample):
    edges = collect_sorted(
        build_payment_links(read_events(spark, sample)), "source", "target"
    )
    assert collect_sorted(
        queries.payment_rings(spark, sample)
    ) == compute_expected_rings(edges)


def test_influence_matches_pagerank_when_high_degree_sender_is_sharded(spark):
    edges = generate_mixed_graph() + generate_mixed_graph()[-30:]
    out_degree = Counter(source for source, _ in edges)
    accounts = {account for edge in edges for account in edge}
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(4):
        dangling_mass = sum(
            score for account, score in scores.items() if account not in out_degree
        )
        previous_scores, scores = scores, dict.fromkeys(
            accounts, (0.15 + 0.85 * dangling_mass) / len(accounts)
        )
        for source, target in edges:
            scores[target] += 0.85 * previous_scores[source] / out_degree[source]
    result_df = influence.compute_account_influence(
        make_links_df(spark, edges), iterations=4, links_per_shard=7
    )
    assert dict(collect_sorted(result_df)) == pytest.approx(scores, rel=1e-9)


def test_exposure_propagates_only_forward_in_time(spark):
    def make_payment(sender, receiver, time, status="done", **overrides):
        return make_event(
            "any", status, f"01 {time}", sender=sender, receiver=receiver, **overrides
        )

    events = [
        make_payment(9, 1, "01:00", "reversed"),
        make_payment(1, 7, "01:00"),
        make_payment(1, 8, "02:00", amount=-5),
        make_payment(1, 3, "09:00"),
        # A path with more hops reaches account 3 earlier, before its payment to account 4.
        make_payment(1, 2, "02:00"),
        make_payment(2, 3, "03:00"),
        make_payment(3, 4, "04:00"),
        make_payment(9, 4, "08:00", "reversed"),
    ]
    assert collect_sorted(tracing.trace_funds(make_df(spark, events))) == [
        (1, at("01 01:00"), True),
        (2, at("01 02:00"), False),
        (3, at("01 03:00"), False),
        (4, at("01 04:00"), True),
    ]


def test_shortcut_edges_traverse_long_chain_only_while_timestamps_increase(
    spark, saves
):
    def make_payment(receiver, status="done"):
        minute = receiver if receiver <= 700 else receiver - 1
        row = make_event(
            "any", status, "01 00:00", sender=receiver - 1, receiver=receiver
        )
        return row._replace(time=row.time + timedelta(minutes=minute))

    chain = [make_payment(2, "reversed"), *map(make_payment, range(3, 1000))]
    exposures = collect_sorted(tracing.trace_funds(make_df(spark, chain), patience=2))
    assert exposures == [
        (row.receiver, row.time, row.receiver == 2) for row in chain[:699]
    ]
    assert len(saves) < 30


def test_shortcut_edges_traverse_chain_with_later_branches(spark, saves):
    def make_payment(sender, receiver, minute, status="done"):
        row = make_event("any", status, "01 00:00", sender=sender, receiver=receiver)
        return row._replace(time=row.time + timedelta(minutes=minute))

    chain = [
        make_payment(1, 2, 0, "reversed"),
        *(make_payment(account, account + 1, account) for account in range(2, 300)),
    ]
    branches = [
        make_payment(account, 1000 + account, 1000 + account)
        for account in range(2, 300)
    ]
    exposures = collect_sorted(tracing.trace_funds(make_df(spark, chain + branches)))
    assert exposures == [
        (row.receiver, row.time, row.receiver == 2) for row in chain + branches
    ]
    assert len(saves) < 30


@pytest.mark.parametrize("analysis", [clusters.account_clusters, rings.payment_rings])
def test_empty_graph_has_no_components(spark, analysis):
    assert analysis(make_links_df(spark, [])).isEmpty()
