"""Test reports on logged runs against hand-computed results."""

from datetime import datetime, timedelta

import pytest

from lagline.plans.runs import forecasts, history
from tests.support import assert_same_rows, check_cases_concurrently, write_tables

NAN = float("nan")
RUN_NAME = "/obs_80_ml_2_n_20_f_tanh_am_0.2_opt_adam_ep_10_bs_1000"


def hour(offset: int) -> datetime:
    return datetime(2018, 1, 1) + timedelta(hours=offset)


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Write run logs for one series with values 0 to 59 and return the data directory.

    Hours 10 to 59 form the holdout set, on which run 1 has an error of +0.5 and run 2 alternates between +3 and -3.
    """
    forecast_log = [(1, 7, hour(n), 1, n + 0.5, hour(70)) for n in range(10, 60)]
    forecast_log += [
        (2, 7, hour(n), 1, n + 3.0 * (-1) ** n, hour(70)) for n in range(10, 60)
    ]
    # Run 1 also has a superseded forecast. Run 3 has two horizons for the last hour and one forecast beyond it.
    forecast_log += [
        (1, 7, hour(59), 1, 999.0, hour(69)),
        (3, 7, hour(60), 1, 1.0, hour(70)),
    ]
    forecast_log += [
        (3, 7, hour(59), 1, 57.0, hour(70)),
        (3, 7, hour(59), 2, 55.0, hour(70)),
    ]
    training_log = [(1, 0, 5, "train", 0, 30, 2.0, 1.0)] * 2 + [
        (1, 0, 5, "train", 1, 10, 10.0, 3.0)
    ]
    training_log += [
        (1, 0, epoch, "validation", 0, 5, loss, 1.0)
        for epoch, loss in ((5, 9.0), (10, 16.0), (15, 4.0))
    ]
    training_log += [(1, 0, 16, "train", 0, 30, NAN, NAN)]
    family_by_run_id = {1: "lstm_model", 2: "bi_lstm_model", 3: "lstm_model"}
    return write_tables(
        tmp_path_factory.mktemp("logs"),
        hourly_counts=[(7, hour(n), float(n), 0.0, 0.0, 0.0, 0.0) for n in range(60)],
        forecast_log=forecast_log,
        training_log=training_log,
        training_runs=[
            (run_id, family, 80, 2, 20, "tanh", 0.2, "adam", 10, 1000, hour(run_id))
            for run_id, family in family_by_run_id.items()
        ],
    )


def unfinished_run(spark, data_dir):
    return forecasts.align_forecasts(spark, data_dir).where("run_id = 3")


EXPECTED_ROWS_BY_JOB = {
    unfinished_run: [
        *((3, 7, hour(n), float(n), None, None) for n in range(10, 59)),
        (3, 7, hour(59), 59.0, 1, 57.0),
        (3, 7, hour(60), None, 1, 1.0),
    ],
    forecasts.forecast_errors: [
        (1, 7, 1, 50, 50, 0.25, 0.5, 0.5),
        (2, 7, 1, 50, 50, 9.0, 3.0, 3.0),
        (3, 7, 1, 2, 1, 4.0, 2.0, 2.0),
        (3, 7, 2, 1, 1, 16.0, 4.0, 4.0),
    ],
    forecasts.forecast_skill: [
        (1, 36, 0.5, 1.0, 24.0, True),
        (2, 36, 3.0, 1.0, 24.0, False),
        (3, 1, 2.0, 1.0, 24.0, False),
    ],
    forecasts.compare_runs: [
        (7, 1, "lstm_model", 0.5, 0.5, 1),
        (7, 2, "bi_lstm_model", 3.0, 3.0, 2),
    ],
    forecasts.family_leaderboard: [
        ("lstm_model", 80, 1, 1, 1, 0.5),
        ("bi_lstm_model", 80, 1, 1, 0, 3.0),
    ],
    history.learning_curves: [
        (1, 0, 5, 4.0, 1.5, 2.0, 9.0, 1.0, 3.0, False),
        (1, 0, 10, None, None, None, 16.0, 1.0, 4.0, False),
        (1, 0, 15, None, None, None, 4.0, 1.0, 2.0, False),
        (1, 0, 16, *[None] * 6, True),
    ],
    history.running_batch_loss: [
        (1, 0, 5, 0, 2.0, 2.0),
        (1, 0, 5, 1, 10.0, 6.0),
        (1, 0, 16, 0, None, None),
    ],
    history.select_checkpoints: [
        (1, 0, 5, 9.0, True),
        (1, 0, 10, 16.0, False),
        (1, 0, 15, 4.0, True),
    ],
    history.run_names: [
        (1, f"lstm_model{RUN_NAME}", 2, False),
        (2, f"bi_lstm_model{RUN_NAME}", 1, True),
        (3, f"lstm_model{RUN_NAME}", 2, True),
    ],
}


def test_reports_match_expected_rows(spark, logs):
    check_cases_concurrently(
        spark,
        lambda job: assert_same_rows(job(spark, logs), EXPECTED_ROWS_BY_JOB[job]),
        list(EXPECTED_ROWS_BY_JOB),
    )
