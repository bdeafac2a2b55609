import json
import random

from syllabase import crosscheck
from syllabase.operators.graph import find_connected_components
from syllabase.plans.analysis.modules import LEVELS_PER_PASS, plan_module_credits
from syllabase.plans.analysis.prerequisites import prerequisite_levels
from tests.support import (
    at,
    to_multiset,
    write_landing_tables,
    make_page,
    plan,
    make_response,
    run_sql,
)


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 2000), 300)
    memberships = [
        (m, f"chain-{n + step}") for n, m in enumerate(chain) for step in (0, 1)
    ]
    memberships += [(member, "hub") for member in range(-200, 0)]
    memberships += [(rng.randrange(300), f"x{rng.randrange(200)}") for _ in range(250)]
    memberships += [(5000, None), (5001, None), *memberships[:20]]

    components = {member: {member} for member, _ in memberships}
    for link in {link for _, link in memberships} - {None}:
        merged = set().union(
            *(components[m] for m, member_link in memberships if member_link == link)
        )
        components.update(dict.fromkeys(merged, merged))

    df = spark.createDataFrame(memberships, "member int, link string")
    result_df = find_connected_components(df, "member", "link", "group")
    assert to_multiset(result_df) == to_multiset(
        (member, min(component)) for member, component in components.items()
    )


def brute_force_levels(source):
    query = crosscheck.render_query("SELECT id, needs, teaches FROM current_markup")
    prerequisites, outcomes = {}, {}
    for key, *skill_lists in run_sql(query, source)[1]:
        prerequisites[key], outcomes[key] = (
            {s["id"] for s in skills or []} - {None} for skills in skill_lists
        )
    levels, acquired = {}, set()
    while ready := [
        key
        for key in prerequisites
        if key not in levels and prerequisites[key] <= acquired
    ]:
        levels.update(dict.fromkeys(ready, max(levels.values(), default=0) + 1))
        acquired.update(*(outcomes[key] for key in ready))
    return to_multiset(
        (key, levels.get(key), len(skills), len(skills - acquired))
        for key, skills in prerequisites.items()
    )


def test_prerequisite_levels_match_brute_force(spark, sample, rough, empty):
    for source in (sample, rough, empty):
        assert to_multiset(prerequisite_levels(spark, source)) == brute_force_levels(
            source
        )


def test_prerequisite_levels_handle_long_chains_shortcuts_and_cycles(spark, tmp_path):
    chain_length = 70
    chain = {n: (list(range(max(n - 2, 0), n)), [n]) for n in range(chain_length)}
    edge_cases = {
        1000: ([40], [60, 61]),
        1001: ([1002], [1001]),
        1002: ([1001, 50], [1002]),
        1003: ([1003, 9999, None], [1003]),
    }
    bodies = [
        {
            "id": key,
            "prerequisites": [{"id": s} for s in prerequisites],
            "outcomes": [{"id": s} for s in outcomes],
        }
        for key, (prerequisites, outcomes) in (chain | edge_cases).items()
    ]
    source = write_landing_tables(
        tmp_path,
        plan_pages=[
            make_page(1, at(1), plan(1, disciplines=[{"discipline_code": "7"}]))
        ],
        markup_responses=[
            make_response(n, body, at(1), key="7") for n, body in enumerate(bodies)
        ],
    )
    expected = brute_force_levels(source)
    assert max(level or 0 for _, level, _, _ in expected) > chain_length - 25
    assert to_multiset(prerequisite_levels(spark, source)) == expected


def test_credits_roll_up_through_module_tree_of_any_depth(spark, tmp_path):
    depth, modules = 2 * LEVELS_PER_PASS + 1, None
    for _ in range(depth):
        modules = [
            None,
            {"name": "m", "disciplines": [{"credits": 2}, {}], "modules": modules},
        ]
    source = write_landing_tables(
        tmp_path,
        plan_pages=[make_page(1, at(1), plan(1, [7]))],
        plan_files=[
            ("7.json", json.dumps({"result": [{"disciplines_blocks": modules}]}))
        ],
    )
    expected = []
    for level in range(1, depth + 1):
        path_prefix = "2." * (level - 1)
        subtree_depth = depth - level + 1
        expected.append(("7.json", 1, path_prefix + "1", level, None, 0, 0, 0))
        expected.append(
            (
                "7.json",
                1,
                path_prefix + "2",
                level,
                "m",
                2 * subtree_depth,
                2,
                2 * subtree_depth,
            )
        )
    assert to_multiset(plan_module_credits(spark, source)) == to_multiset(expected)
