"""State of the stream that evaluates predictions.

For each symbol it keeps the current prediction of every run and the current close of
every session.  Every access to the state costs a call, so dates are kept by quarter: a
long history takes few calls, and a day's rows read and write only the quarters they
touch.  The state grows with the calendar, not with how often rows are loaded again.

Spark hands rows over as pandas frames, since it would read them value by value
otherwise.  Pandas has no null in numbers, so ``framed`` marks those.
"""

from __future__ import annotations

import datetime as _dt
from collections import namedtuple
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState

OUTPUT = ("symbol string, run_date date, prediction_date date, predicted_close double, has_actual boolean, "
          "actual_close double")
_OUTPUT_FRAME = pa.schema([("symbol", pa.string()), ("run_date", pa.date32()), ("prediction_date", pa.date32()),
                           ("predicted_close", pa.float64()), ("has_actual", pa.bool_()), ("actual_close", pa.float64())])

# The least long stands for null; no time and no id comes near it.
_NO_NUMBER = -2 ** 63
_Input = namedtuple("_Input", "day run_date stamp prediction_id value")


def framed(rows: DataFrame) -> DataFrame:
    """Input of ``FramedEvaluations`` from rows of ``symbol`` and the fields of ``_Input``."""
    number = lambda name: F.coalesce(name, F.lit(_NO_NUMBER)).alias(name)
    return rows.select("symbol", "day", "run_date", number("stamp"), number("prediction_id"), "value",
                       F.col("value").isNotNull().alias("has_value"))


def _newer(one: tuple, other: tuple | None) -> bool:
    """Whether a version replaces another.  Of values with equal stamps the larger
    counts, and any before none, so that the order of arrival makes no difference."""
    rank = lambda version: [(value is not None, value) if value is not None else (False, 0) for value in version]
    return other is None or rank(one) > rank(other)


def _quarter(at: _dt.date | None) -> _dt.date | None:
    return at and _dt.date(at.year, (at.month - 1) // 3 * 3 + 1, 1)


class Versions:
    """The current version of each date of one symbol, read from the state by quarter."""

    def __init__(self, state: MapState):
        self.state, self.known = state, state.exists()
        self.quarters: dict[_dt.date | None, dict[_dt.date | None, tuple]] = {}

    def of(self, quarter: _dt.date | None) -> dict[_dt.date | None, tuple]:
        """All versions of a quarter, by date."""
        if quarter not in self.quarters:
            columns = self.state.getValue((quarter,)) if self.known else None
            self.quarters[quarter] = {at: tuple(version) for at, *version in zip(*columns or ())}
        return self.quarters[quarter]

    def get(self, at: _dt.date | None) -> tuple | None:
        return self.of(_quarter(at)).get(at)

    def update(self, found: dict[_dt.date | None, tuple]) -> set[_dt.date | None]:
        """Store the versions that are newer than those known, and name their dates."""
        newer = {at for at, version in found.items() if _newer(version, self.get(at))}
        for at in newer:
            self.of(_quarter(at))[at] = found[at]
        for quarter in set(map(_quarter, newer)):
            columns = zip(*((at, *version) for at, version in self.of(quarter).items()))
            self.state.updateValue((quarter,), tuple(map(list, columns)))
        return newer


class Evaluations(StatefulProcessor):
    """Gives every run anew whose prediction or actual close changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getMapState("runs", "quarter date", "run_dates array<date>, stamps array<long>, "
                                       "prediction_ids array<long>, days array<date>, values array<double>")
        self.closes = handle.getMapState("closes", "quarter date",
                                         "days array<date>, stamps array<long>, values array<double>")
        # Quarters of the runs that ever predicted a session of a quarter.
        self.waiting = handle.getMapState("waiting", "quarter date", "run_quarters array<date>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        new_runs: dict[_dt.date, tuple] = {}
        new_closes: dict[_dt.date, tuple] = {}
        for row in rows:
            newest, at, version = (new_closes, row.day, (row.stamp, row.value)) if row.run_date is None else (
                new_runs, row.run_date, (row.stamp, row.prediction_id, row.day, row.value))
            if _newer(version, newest.get(at)):
                newest[at] = version
        runs, closes = Versions(self.runs), Versions(self.closes)
        days, changed = closes.update(new_closes), runs.update(new_runs)
        self._wait({(_quarter(new_runs[run_date][2]), _quarter(run_date)) for run_date in changed})
        for quarter in {run for day in set(map(_quarter, days)) for run in self._waiting_for(day)}:
            changed |= {run_date for run_date, (_, _, day, _) in runs.of(quarter).items() if day in days}
        for run_date in sorted(changed):
            _, _, day, value = runs.get(run_date)
            actual = closes.get(day)
            yield Row(symbol=key[0], run_date=run_date, prediction_date=day, predicted_close=value,
                      has_actual=actual is not None, actual_close=actual[1] if actual else None)

    def _wait(self, pairs: set[tuple[_dt.date | None, _dt.date]]) -> None:
        """Remember which quarters' runs predict sessions of which quarters."""
        for day in {day for day, _ in pairs}:
            known = self._waiting_for(day)
            if more := {run for other, run in pairs if other == day}.difference(known):
                self.waiting.updateValue((day,), ([*known, *more],))

    def _waiting_for(self, day: _dt.date | None) -> list[_dt.date]:
        return (self.waiting.getValue((day,)) or ([],))[0] if self.waiting.exists() else []

    def close(self) -> None:
        pass


class FramedEvaluations(Evaluations):
    """The same evaluations, taking rows as ``framed`` gives them and returning frames."""

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        found = [row.asDict() for row in super().handleInputRows(key, self._rows(rows), timerValues)]
        if found:
            # Columns kept by Arrow tell a null from a NaN.
            yield pa.Table.from_pylist(found, _OUTPUT_FRAME).to_pandas(types_mapper=pd.ArrowDtype)

    @staticmethod
    def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[_Input]:
        number = lambda value: None if value == _NO_NUMBER else value
        for frame in frames:
            columns = (frame[name].tolist() for name in (*_Input._fields, "has_value"))
            for day, run_date, stamp, prediction_id, value, has_value in zip(*columns):
                yield _Input(day, run_date, number(stamp), number(prediction_id), value if has_value else None)
