"""Builders for synthetic fleet table rows. Omitted columns default to null."""

from __future__ import annotations

from datetime import date

from tests.support import OPEN_END_TIME, at
from tidemark.fleet.tables import ACTIVE, OPERATING_LEASE


def make_vehicle_row(vehicle_key, fuel_type="Gasóleo", **overrides):
    validity = {
        "meta_valid_from": at(1, 0),
        "meta_valid_to": OPEN_END_TIME,
        "meta_is_current": True,
    }
    keys = {"suk_vehicle_key": vehicle_key, "buk_vehicle_code": f"V{vehicle_key}"}
    return keys | validity | {"fuel_type": fuel_type} | overrides


def make_lease_row(vehicle_key, km_limit, **overrides):
    terms = {
        "contract_type": OPERATING_LEASE,
        "contract_status": ACTIVE,
        "km_limit": km_limit,
    }
    return (
        make_vehicle_row(vehicle_key, buk_contract_code=f"C{vehicle_key}")
        | terms
        | overrides
    )


def fact(vehicle_key, litres=None, km=None, day=date(2024, 1, 1)):
    measures = {"nm_fuel_l": litres, "nm_actual_km": km, "flg_is_active_vehicle": 1}
    return {"suk_vehicle_key": vehicle_key, "snapshot_date": day} | measures


def line(number, loaded=at(1), **values):
    return {
        "meta_line_id": number,
        "meta_load_ts": loaded,
        "meta_arrival_ts": loaded,
    } | values


def make_log_entry(number, status="SUCCESSFUL", **overrides):
    run_fields = {
        "run_id": 1,
        "job_name": "job",
        "stage": "gold",
        "logged_at": at(number),
    }
    return run_fields | {"log_id": number, "status": status} | overrides
