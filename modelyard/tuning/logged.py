"""Tune the hyperparameters of any algorithm using metrics parsed from its training log."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from modelyard.functions.numbers import DECIMAL_PATTERN
from modelyard.models.base import training_log
from modelyard.models.custom import CustomEstimator
from modelyard.plans.folders import Folder
from modelyard.tuning.ranges import Settings
from modelyard.tuning.tuner import FitTrial, Tuner

logger = logging.getLogger(__name__)


class _LogRecorder(logging.Handler):
    """Forward each log message to the current thread's recording callback, if one is set."""

    recording: ContextVar[Callable[[str], None] | None] = ContextVar(
        "recording", default=None
    )

    def emit(self, record: logging.LogRecord) -> None:
        if write_line := self.recording.get():
            write_line(f"{record.getMessage()}\n")


_LOG_RECORDER = _LogRecorder()


@contextmanager
def recorded_log(folder: Folder, name: str) -> Iterator[None]:
    """Capture the calling thread's training log to a file while the context is active, flushing after each line."""
    lines = []

    def write_line(line: str) -> None:
        lines.append(line)
        folder.write_text(name, "".join(lines))

    write_line("")
    training_log.addHandler(_LOG_RECORDER)
    token = _LOG_RECORDER.recording.set(write_line)
    try:
        yield
    finally:
        _LOG_RECORDER.recording.reset(token)


class LogTuner(Tuner):
    """Run trials of a ``CustomEstimator`` and save each trial's log under ``logs``.

    ``metrics`` maps metric names to regexes whose first capture group is a number; the last match in a trial's log
    gives the value. A trial that fails or does not log the ``objective`` cannot be selected as the best, and does
    not abort the other trials.
    """

    def __init__(
        self,
        folder: Folder,
        metrics: Mapping[str, str],
        objective: str,
        minimize: bool,
        max_parallel: int = 3,
    ):
        if objective not in metrics:
            raise ValueError(
                f"the objective {objective!r} is none of the metrics {list(metrics)}"
            )
        super().__init__(folder, minimize, max_parallel)
        self._patterns = {
            name: re.compile(pattern) for name, pattern in metrics.items()
        }
        self._objective = objective

    def tune(
        self, estimator: CustomEstimator, df: DataFrame, candidates: Iterable[Settings]
    ) -> None:
        self.run(
            candidates,
            lambda settings: (estimator.with_settings(settings).fit(df), None),
        )

    @property
    def metric_names(self) -> list[str]:
        return list(self._patterns)

    def metrics_of(self, trial_number: int) -> dict[str, float | None]:
        """Parse a trial's metrics from its log. A metric is None if it has no match or its last match is not numeric."""
        log = self.folder.read_text(_trial_log_path(trial_number))

        def parse_last_match(pattern: re.Pattern) -> float | None:
            *_, text = "", *(match[1] or "" for match in pattern.finditer(log))
            return float(text) if re.fullmatch(DECIMAL_PATTERN, text) else None

        return {
            name: parse_last_match(pattern) for name, pattern in self._patterns.items()
        }

    def _run_trial(self, trial_number: int, settings: Settings, fit: FitTrial) -> None:
        def fit_and_read_log(settings: Settings) -> tuple:
            with recorded_log(self.folder, _trial_log_path(trial_number)):
                model, _ = fit(settings)
            return model, self.metrics_of(trial_number)[self._objective]

        try:
            super()._run_trial(trial_number, settings, fit_and_read_log)
        except Exception as error:
            if not any(
                trial.number == trial_number and trial.status == "Failed"
                for trial in self.trials
            ):
                raise
            logger.warning("trial %d failed: %s", trial_number, error)


def _trial_log_path(trial_number: int) -> str:
    return f"logs/{trial_number:05d}.log"
