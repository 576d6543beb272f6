import random

import pytest

from tallyhouse.network import queries
from tallyhouse.network.shared_identity import PLACEHOLDER_DEVICE
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.parent_links import find_roots
from tests.support.tables import collect_values, write_tables

SIGNUP_TIMES = [None, "2024-01-01", "2024-01-02"]
QUERIES = [
    queries.user_referrals,
    queries.referral_roots,
    queries.referral_downline,
    queries.agent_team_totals,
    queries.linked_accounts,
]


@pytest.fixture(scope="module")
def odd_site(tmp_path_factory) -> str:
    """Synthetic referral graph with shuffled user IDs.

    Contains cycles of length 1, 2, 4, 7 and 17, a 35-node chain, and one inviter
    who referred about a third of the remaining users.
    """
    rng = random.Random(6)
    ids, inviters = rng.sample(range(-20, 280), 300), []
    for length in (1, 2, 4, 7, 17):
        inviters += [ids[len(inviters) + (n + 1) % length] for n in range(length)]
    inviters += [None, 0, 9999]
    inviters += [ids[len(inviters) + n - 1] for n in range(35)]
    inviters += [
        ids[rng.choice([20, n - 1, rng.randrange(n)])]
        for n in range(len(inviters), len(ids))
    ]

    def make_agent_levels():
        return {
            f"agent_level{level}": rng.choice([None, 0, 1, 1, 2, 9999])
            for level in (1, 2, 3, 4)
        }

    # The first 40 users form a chain, linked alternately by a shared phone and a shared device.
    phones = [f"p{n // 2}" for n in range(40)] + [
        rng.choice([None, "", "busy", "d1", f"own{n}"]) for n in range(260)
    ]
    devices = [f"d{(n + 1) // 2}" for n in range(40)]
    devices += [
        rng.choice([None, "", PLACEHOLDER_DEVICE, f"x{rng.randrange(60)}"])
        for _ in range(260)
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        user_agents=[
            {"user_id": n, "inviter_user_id": inviter} | make_agent_levels()
            for n, inviter in zip(ids, inviters)
        ],
        user_financials=[
            {"user_id": n, "total_deposits": rng.choice([None, -3, n])}
            for n in ids[::2]
        ],
        users=[
            {
                "user_id": n,
                "phone": phone,
                "user_status": n % 3,
                "create_time": rng.choice(SIGNUP_TIMES),
            }
            for n, phone in zip(ids[:-30], phones)
        ],
        user_devices=[
            {"user_id": n, "device_id": device} for n, device in zip(ids, devices)
        ],
    )


def test_user_referrals_filters_by_inviter(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        users=[
            {"user_id": n, "create_time": SIGNUP_TIMES[n % 3]} for n in (1, 2, 3, 4)
        ],
        user_agents=[
            {"user_id": n, "inviter_user_id": 9 if n < 4 else 8} for n in (1, 2, 3, 4)
        ],
    )
    invitees_df = queries.user_referrals(spark, folder, inviter_user_id=9).orderBy(
        "position"
    )
    assert collect_values(invitees_df, "user_id") == [3, 2, 1]


def test_graph_operators_handle_deep_chains(spark):
    length = 5_000
    chain_df = spark.range(length).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    assert (
        find_roots(chain_df, length).filter("root = 0 AND depth = node").count()
        == length
    )
    component_sizes_df = (
        connected_components(chain_df.toDF("a", "b")).groupBy("component").count()
    )
    assert collect_values(component_sizes_df, "count") == [length]
