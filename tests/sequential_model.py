"""The lot's rules applied one event at a time, as a plain Python loop.

Used by the tests as a brute-force model of the gate and registry jobs. It
reads small inputs that the tests collect, so it only runs on test data.
"""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_EVEN, Decimal

RATE_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def usable_rate(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not RATE_RE.match(t):
        return None
    v = float(t)
    if not math.isfinite(v) or abs(v) >= 1e9:
        return None
    return v


def cents(x: float) -> Decimal:
    """Exact binary value of the double, rounded half-even to cents."""
    return Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def micros(a, b) -> int:
    d = b - a
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def gate(events, plates_to_ids, open_stays, default_rate=5.0):
    """Applies events (dicts with event_id, ts, plate, kind, hourly_rate).

    ``open_stays`` maps stay_id -> (vehicle_id, entry_ts). Returns
    (outcomes by event_id, stays dict stay_id -> [vehicle_id, entry, exit, fee],
    exit links event_id -> (stay_id, fee)).
    """
    seen = {}
    for e in events:
        seen.setdefault(e["event_id"], e)
    evs = sorted(seen.values(), key=lambda e: (e["ts"], e["event_id"]))
    open_by_vehicle: dict[int, list[int]] = {}
    stays = {}
    for sid, (vid, ent) in open_stays.items():
        open_by_vehicle.setdefault(vid, []).append(sid)
        stays[sid] = [vid, ent, None, None]
    outcomes, links = {}, {}
    for e in evs:
        plate = e["plate"]
        if plate is None or plate == "":
            outcomes[e["event_id"]] = ("missing_plate", None)
            continue
        up = plate.upper()
        vid = plates_to_ids.get(up)
        if e["kind"] == "EXIT" and e["hourly_rate"] is not None and usable_rate(e["hourly_rate"]) is None:
            outcomes[e["event_id"]] = ("invalid_rate", vid)
            continue
        if vid is None:
            outcomes[e["event_id"]] = ("unknown_plate", None)
            continue
        opened = open_by_vehicle.setdefault(vid, [])
        if e["kind"] == "ENTRY":
            if opened:
                outcomes[e["event_id"]] = ("already_parked", vid)
            else:
                opened.append(e["event_id"])
                stays[e["event_id"]] = [vid, e["ts"], None, None]
                outcomes[e["event_id"]] = ("accepted", vid)
        else:
            if not opened:
                outcomes[e["event_id"]] = ("not_parked", vid)
            else:
                sid = min(opened)
                opened.remove(sid)
                rate = usable_rate(e["hourly_rate"])
                rate = default_rate if rate is None else rate
                st = stays[sid]
                hours = micros(st[1], e["ts"]) / 1e6 / 3600
                st[2] = e["ts"]
                st[3] = cents(hours * rate)
                outcomes[e["event_id"]] = ("accepted", vid)
                links[e["event_id"]] = (sid, st[3])
    return outcomes, stays, links


def registry(vehicles, registrations, edits, deletions, vehicle_ids_with_stays, mark):
    """Applies registry requests one by one in seq order.

    ``vehicles``: plate -> vehicle_id. Returns outcomes seq -> (action, outcome, vehicle_id)
    and the final plate -> vehicle_id map. New ids count up from ``mark``.
    """
    reqs = [(r["seq"], "register", r) for r in registrations]
    reqs += [(r["seq"], "edit", r) for r in edits]
    reqs += [(r["seq"], "delete", r) for r in deletions]
    reqs.sort(key=lambda x: x[0])
    current = dict(vehicles)
    has_stays = set(vehicle_ids_with_stays)
    next_id = mark
    out = {}
    for seq, action, r in reqs:
        if action == "register":
            fields = [r["plate"], r["model"], r["color"], r["owner"]]
            if any(f is None or f == "" for f in fields):
                out[seq] = (action, "missing_field", None)
                continue
            plate = r["plate"].upper()
            if plate in current:
                out[seq] = (action, "duplicate_plate", None)
                continue
            next_id += 1
            current[plate] = next_id
            out[seq] = (action, "accepted", next_id)
        elif action == "edit":
            vid = current.get(r["plate"])
            out[seq] = (action, "unknown_plate", None) if vid is None else (action, "accepted", vid)
        else:
            vid = current.get(r["plate"])
            if vid is None:
                out[seq] = (action, "unknown_plate", None)
            elif vid in has_stays:
                out[seq] = (action, "has_stays", vid)
            else:
                del current[r["plate"]]
                out[seq] = (action, "accepted", vid)
    return out, current


def lot_log(events, requests, plates, stays_by_vehicle, open_stays, mark, default_rate=5.0):
    """Applies timed requests and gate events one by one in time order, requests first at equal times.

    ``requests`` are (ts, seq, action, row); ``plates`` maps plate -> [vehicle_id, type];
    ``stays_by_vehicle`` holds the vehicles with stays; ``open_stays`` maps stay_id ->
    (vehicle_id, entry_ts). Returns rows (action, ref_id, outcome, type, fee), the
    plates and the stays that the log opened or closed.
    """
    distinct = {e["event_id"]: e for e in events}
    log = [(ts, 0, seq, action, r) for ts, seq, action, r in requests]
    log += [(e["ts"], 1, e["event_id"], e["kind"], e) for e in distinct.values()]
    plates, used, parked, changed, rows = {p: list(v) for p, v in plates.items()}, set(stays_by_vehicle), {}, {}, []
    for sid, (vid, entry) in open_stays.items():
        parked.setdefault(vid, {})[sid] = entry
    for ts, step, ref, action, r in sorted(log, key=lambda x: x[:3]):
        plate, outcome, kind, fee = r["plate"], "accepted", None, None
        if step:
            found = plates.get((plate or "").upper())
            rate = usable_rate(r["hourly_rate"])
            if not plate:
                outcome = "missing_plate"
            elif action == "EXIT" and r["hourly_rate"] is not None and rate is None:
                outcome = "invalid_rate"
            elif found is None:
                outcome = "unknown_plate"
            else:
                own = parked.setdefault(found[0], {})
                if action == "ENTRY" and own:
                    outcome = "already_parked"
                elif action == "ENTRY":
                    own[ref] = ts
                    used.add(found[0])
                    changed[ref] = (found[0], ts, None, None)
                elif not own:
                    outcome = "not_parked"
                else:
                    sid = min(own)
                    entry = own.pop(sid)
                    fee = cents(micros(entry, ts) / 1e6 / 3600 * (default_rate if rate is None else rate))
                    changed[sid] = (found[0], entry, ts, fee)
                if outcome == "accepted":
                    kind = found[1]
        elif action == "register":
            if any(not r[f] for f in ("plate", "model", "color", "owner")):
                outcome = "missing_field"
            elif plate.upper() in plates:
                outcome = "duplicate_plate"
            else:
                mark += 1
                kind = "Carro" if r["vehicle_type"] is None else r["vehicle_type"]
                plates[plate.upper()] = [mark, kind]
        elif not plate or plate not in plates:
            outcome = "unknown_plate"
        elif action == "edit":
            plates[plate][1] = kind = r["vehicle_type"]
        elif plates[plate][0] in used:
            outcome = "has_stays"
        else:
            del plates[plate]
        rows.append((action, ref, outcome, kind, fee))
    return rows, plates, changed
