import random

from tests.support import assert_same_rows, event, make_events_df
from tillhouse.operators.identity import link_users_by_session


def test_linking_handles_long_chains_large_sessions_and_isolated_users(spark):
    chain_users = random.Random(5).sample(range(-100, 200), 300)
    chain_pairs = [
        (user, f"link {i}") for i in range(299) for user in chain_users[i : i + 2]
    ]
    shared_session_pairs = [(user, "kiosk") for user in range(1000, 6000)]
    isolated_pairs = [
        (7000, None),
        (7001, None),
        (7000, "a"),
        (None, "a"),
        (None, "b"),
        (7001, "b"),
    ]
    events = make_events_df(
        spark,
        [
            event(user=user, session=session)
            for user, session in chain_pairs + shared_session_pairs + isolated_pairs
        ],
    )

    expected = [(user, -100, 300) for user in chain_users] + [
        (user, 1000, 5000) for user, _ in shared_session_pairs
    ]
    assert_same_rows(
        link_users_by_session(events), [*expected, (7000, 7000, 1), (7001, 7001, 1)]
    )


def test_user_present_in_all_sessions_is_salted(spark, salted_keys):
    events = make_events_df(
        spark,
        [
            event(user=user, session=str(session_owner))
            for session_owner in range(500)
            for user in (session_owner, 500)
        ],
    )
    assert_same_rows(
        link_users_by_session(events), [(user, 0, 501) for user in range(501)]
    )
    assert ("high",) in salted_keys
