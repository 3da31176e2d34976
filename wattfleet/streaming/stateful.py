"""Stateful streaming jobs that process each meter's captures in arrival order, with a small state per meter.

Input streams should deliver increasing ``seq`` values across micro-batches. A capture at or below its meter's last
processed ``seq`` is either late or a duplicate. The state cannot distinguish the two, so the capture is quarantined
with the reason ``out_of_order``. Captures are decoded before the shuffle, so a meter's task receives only a few
numeric values per capture, and only for one micro-batch at a time.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattfleet.catalog import Coil, Measure, column_names
from wattfleet.functions.times import epoch_seconds, from_epoch_seconds
from wattfleet.readings import value_column_exprs
from wattfleet.sources.coils import decode_alarm_masks, explode_coils
from wattfleet.sources.rejects import out_of_order, quarantine_change
from wattfleet.sources.store import TableChange, Store
from wattfleet.sources.xml_polls import parse_polls
from wattfleet.streaming.feeds import start_store_stream
from wattfleet.workspace import cached

SERVED_POLLS_TABLE = "served_polls"
TRANSITIONS_TABLE = "transitions"

# Marks that no capture has been seen yet; compares lower than any seq or timestamp.
_UNSET_SENTINEL = np.iinfo(np.int64).min
_CAPTURE_SCHEMA = "meter_id STRING, seq BIGINT, epoch_s BIGINT, is_new BOOLEAN"
_EPOCH_S_EXPR = f"{epoch_seconds('ts')} AS epoch_s"
_TS_EXPR = f"{from_epoch_seconds('epoch_s')} AS ts"


def throttle(
    polls: DataFrame,
    output: str,
    measures: Sequence[Measure],
    min_interval_s: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Accept at most one XML poll per meter every ``min_interval_s`` seconds, and serve cached values in between.

    Each row of the ``served_polls`` table records whether its poll was ``accepted`` and holds the values of the latest
    valid accepted poll, whose ``seq`` is ``value_seq``. Polls timestamped before the last accepted poll are dropped.
    """
    value_columns = column_names(measures)
    initial_state = (
        _UNSET_SENTINEL,
        _UNSET_SENTINEL,
        _UNSET_SENTINEL,
        [np.nan] * len(value_columns),
    )

    def throttle_meter(
        _key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_seq, last_accepted_s, cached_seq, cached_values = (
            state.getOption or initial_state
        )
        new_pdf, late_pdf = _split_new_and_late(pdf_iter, last_seq)
        if not late_pdf.empty:
            yield late_pdf.drop(columns="is_good").assign(
                accepted=False, value_seq=late_pdf["seq"]
            )
        if new_pdf.empty:
            return
        is_accepted, is_served = np.zeros((2, len(new_pdf)), bool)
        for i, epoch_s in enumerate(new_pdf["epoch_s"].tolist()):
            if epoch_s >= last_accepted_s + min_interval_s:
                is_accepted[i], last_accepted_s = True, epoch_s
            is_served[i] = epoch_s >= last_accepted_s

        refreshes_cache = is_accepted & new_pdf["is_good"].to_numpy()
        seqs = np.append(cached_seq, new_pdf["seq"].to_numpy()[refreshes_cache])
        values = np.vstack(
            [cached_values, new_pdf[value_columns].to_numpy(float)[refreshes_cache]]
        )
        state.update(
            (
                int(new_pdf["seq"].iloc[-1]),
                last_accepted_s,
                int(seqs[-1]),
                values[-1].tolist(),
            )
        )

        cache_indices = np.cumsum(refreshes_cache)
        served_values = dict(zip(value_columns, values[cache_indices].T, strict=True))
        yield new_pdf.drop(columns="is_good").assign(
            accepted=is_accepted, value_seq=seqs[cache_indices], **served_values
        )[is_served]

    throttled_df = (
        parse_polls(polls, measures)
        .selectExpr(
            "meter_id",
            "seq",
            _EPOCH_S_EXPR,
            "reason IS NULL AS is_good",
            *value_column_exprs(measures),
        )
        .groupBy("meter_id")
        .applyInPandasWithState(
            throttle_meter,
            ", ".join(
                [
                    _CAPTURE_SCHEMA,
                    "accepted BOOLEAN",
                    "value_seq BIGINT",
                    *(f"{name} DOUBLE" for name in value_columns),
                ]
            ),
            "last_seq BIGINT, accepted_s BIGINT, cached_seq BIGINT, cached_values ARRAY<DOUBLE>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def build_served_polls_change(new_df: DataFrame) -> TableChange:
        value_seq_expr = f"nullif(value_seq, {_UNSET_SENTINEL}L) AS value_seq"
        return TableChange(
            SERVED_POLLS_TABLE,
            new_df.selectExpr(
                "seq", "meter_id", _TS_EXPR, "accepted", value_seq_expr, *value_columns
            ),
        )

    return _keep(
        throttled_df,
        "xml_polls",
        value_columns,
        build_served_polls_change,
        output,
        every,
    )


def notify_transitions(
    frames: DataFrame, output: str, coils: Sequence[Coil], every: str | None = None
) -> StreamingQuery:
    """Append a row to ``transitions`` when an alarm is ``raised`` or ``cleared``.

    Frames older than the meter's latest event time do not affect the alarm state.
    """

    def detect_mask_changes(
        _key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_seq, max_epoch_s, last_mask = state.getOption or (
            _UNSET_SENTINEL,
            _UNSET_SENTINEL,
            0,
        )
        new_pdf, late_pdf = _split_new_and_late(pdf_iter, last_seq)
        if not late_pdf.empty:
            yield late_pdf.assign(flipped=0)
        if new_pdf.empty:
            return
        running_max_s = np.maximum.accumulate(
            np.maximum(new_pdf["epoch_s"].to_numpy(), max_epoch_s)
        )
        in_order_pdf = new_pdf[new_pdf["epoch_s"].to_numpy() == running_max_s]
        masks = np.append(last_mask, in_order_pdf["mask"].to_numpy())
        state.update(
            (int(new_pdf["seq"].iloc[-1]), int(running_max_s[-1]), int(masks[-1]))
        )
        flipped_bits = masks[1:] ^ masks[:-1]
        yield in_order_pdf.assign(flipped=flipped_bits)[flipped_bits != 0]

    mask_changes_df = (
        decode_alarm_masks(frames, coils)
        .selectExpr("meter_id", "seq", _EPOCH_S_EXPR, "mask")
        .groupBy("meter_id")
        .applyInPandasWithState(
            detect_mask_changes,
            f"{_CAPTURE_SCHEMA}, mask BIGINT, flipped BIGINT",
            "last_seq BIGINT, newest_s BIGINT, mask BIGINT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def build_transitions_change(new_df: DataFrame) -> TableChange:
        flipped_coils_df = explode_coils(new_df, coils).where(
            "bit_get(flipped, bit_no) = 1"
        )
        transition_expr = "IF(is_on, 'raised', 'cleared') AS transition"
        return TableChange(
            TRANSITIONS_TABLE,
            flipped_coils_df.selectExpr(
                "seq", "meter_id", _TS_EXPR, "code", transition_expr
            ),
        )

    return _keep(
        mask_changes_df,
        "coil_frames",
        ["mask"],
        build_transitions_change,
        output,
        every,
    )


def _keep(
    stream_df: DataFrame,
    source_table: str,
    decoded_columns: Sequence[str],
    build_change: Callable[[DataFrame], TableChange],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that commits the result of ``build_change`` for each micro-batch's new captures.

    Late and duplicate captures are quarantined along with their ``decoded_columns``.
    """

    def commit_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changes = [build_change(batch_df.where("is_new"))]
            late_df = batch_df.where("NOT is_new").selectExpr(
                "seq", "meter_id", _TS_EXPR, *decoded_columns
            )
            if late_df.count():
                changes.append(
                    quarantine_change(store, out_of_order(source_table, late_df))
                )
            store.commit(*changes, batch_id=batch_id)

    return start_store_stream(stream_df, output, commit_batch, every)


def _split_new_and_late(
    pdf_iter: Iterator[pd.DataFrame], last_seq: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Sort and deduplicate a meter's captures by ``seq``, then split them into new (above ``last_seq``) and late."""
    pdf = pd.concat(pdf_iter, ignore_index=True)
    seqs, first_indices = np.unique(pdf["seq"].to_numpy(), return_index=True)
    pdf = pdf.iloc[first_indices].assign(is_new=seqs > last_seq)
    return pdf[seqs > last_seq], pdf[seqs <= last_seq]
