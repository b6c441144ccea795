"""Every job by name, for the command line."""

from __future__ import annotations

from dastarkhan.plans import (
    account_edits,
    accounts,
    admin,
    audits,
    catalog,
    couriers,
    duplicate_accounts,
    geo,
    lifecycle,
    menu_edits,
    notifications,
    payments,
    planning,
    quality,
    replays,
    reports,
    sign_in_codes,
    signups,
    snapshots,
    supply,
    views,
)
from dastarkhan.streaming import callbacks, events, live_periods, orders, otp, pings, status_history, tracking

MODULES = (
    reports, views, accounts, catalog, admin, lifecycle, menu_edits, account_edits, payments, quality, audits,
    couriers, notifications, geo, sign_in_codes, signups, replays, snapshots, supply,
    planning, duplicate_accounts,
)
STREAMS = {
    "ingest_courier_pings": pings.ingest_courier_pings,
    "order_event_consumer": events.order_event_consumer,
    "stream_order_status": orders.stream_order_status,
    "payment_callback_ingest": callbacks.payment_callback_ingest,
    "stream_otp_audit": otp.stream_otp_audit,
    "courier_live_periods": live_periods.courier_live_periods,
    "order_status_history": status_history.order_status_history,
    "stream_tracking_feed": tracking.stream_tracking_feed,
}


def all_jobs() -> dict:
    """Public functions of the plan modules that take ``(spark, source)``, plus the streams."""
    import inspect

    out = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != m.__name__:
                continue
            params = inspect.signature(fn).parameters
            names = list(params)
            rest_optional = all(p.default is not inspect.Parameter.empty for p in list(params.values())[2:])
            if names[:2] == ["spark", "source"] and rest_optional:
                out[name] = fn
    out.update(STREAMS)
    return out
