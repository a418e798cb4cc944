"""Verify that applying updates by aggregation matches replaying them sequentially."""

from itertools import product

from sanimart.loading.corrections import apply_updates_in_order
from sanimart.sources.tables import SourceFolder
from tests.datasets import DIED, DISCHARGED, UNDECIDED, BASE_DIMENSION_ROWS, update
from tests.support import collect_sorted_rows

OUTCOME_FLAGS = {DISCHARGED: False, DIED: True, UNDECIDED: None}
UNKNOWN_OUTCOME = 99


def replay_corrections(admission: dict, changes: tuple[dict, ...]) -> tuple:
    for change in changes:
        admission = admission | change
        admission["fl_obito"] = OUTCOME_FLAGS.get(
            admission["id_desfecho"], admission["fl_obito"]
        )
    return admission["id_desfecho"], admission["fl_obito"]


def test_matches_sequential_replay_for_up_to_three_outcome_and_flag_updates(
    spark, source
):
    outcome_changes = [
        {},
        *({"id_desfecho": value} for value in (None, DIED, UNDECIDED)),
    ]
    flag_changes = [{}, *({"fl_obito": value} for value in (None, False, True))]
    changes = [
        outcome_change | flag_change
        for outcome_change, flag_change in product(outcome_changes, flag_changes)
    ]
    initial_states = [
        {"id_desfecho": outcome, "fl_obito": flag}
        for outcome, flag in product((None, DISCHARGED, UNKNOWN_OUTCOME), (None, True))
    ]
    histories = [
        history for length in (1, 2, 3) for history in product(changes, repeat=length)
    ]
    cases = dict(enumerate(product(initial_states, histories), 1))

    events = [
        update(key, **change, ls_nulas=list(change))
        for key, (_, history) in cases.items()
        for change in history
    ]
    admissions = [initial_state for initial_state, _ in cases.values()]
    tables = SourceFolder(
        spark, source(**BASE_DIMENSION_ROWS, admissions=admissions, events=events)
    )
    updated_df = apply_updates_in_order(
        tables.admissions, tables.events.repartition(5), tables.outcomes
    )
    assert collect_sorted_rows(
        updated_df["id_internacao", "id_desfecho", "fl_obito"]
    ) == [
        (key, *replay_corrections(initial_state, history))
        for key, (initial_state, history) in cases.items()
    ]
