"""Plain SQL statements of what the lot's jobs return, for checking them on DuckDB.

Each constant is one DuckDB query over the dumps registered as views under
their own names (``veiculos``, ``movimentacoes``, ``gate_events``,
``registrations``, ``edits``, ``deletions``), with the jobs' default
parameters. They state results independently of the Spark plans, so tests
can compare the two. Money is rounded with ``printf('%.2f')``, which rounds
the exact binary value half-even like the jobs do.
"""

from __future__ import annotations

# A readable time text: the date-time pattern, a real calendar date, an hour below 24.
_READABLE = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?') "
    "AND try_cast({c} AS TIMESTAMP) IS NOT NULL AND substr({c}, 12, 2) < '24')"
)

# The stays table: readable dump rows with parsed times and the fee at cents.
READABLE_STAYS = f"""
stays AS (
  SELECT id AS stay_id, veiculo_id AS vehicle_id,
         TRY_CAST(entrada AS TIMESTAMP) AS entry_ts,
         TRY_CAST(saida AS TIMESTAMP) AS exit_ts,
         CAST(printf('%.2f', valor_pago) AS DECIMAL(18,2)) AS fee
  FROM movimentacoes
  WHERE {_READABLE.format(c="entrada")} AND (saida IS NULL OR {_READABLE.format(c="saida")})
)"""

# The registry table.
VEHICLES = """
vehicles AS (
  SELECT id AS vehicle_id, placa AS plate, modelo AS model, cor AS color, proprietario AS owner, tipo AS vehicle_type
  FROM veiculos
)"""

# Stays joined to the registry, with report hours.
DETAILS = f"""
WITH {READABLE_STAYS.strip()}, {VEHICLES.strip()},
details AS (
  SELECT s.stay_id, v.plate, v.model, v.vehicle_type, s.entry_ts, s.exit_ts,
         (epoch_us(s.exit_ts) - epoch_us(s.entry_ts)) / 3.6e9 AS hours, s.fee
  FROM stays s JOIN vehicles v ON s.vehicle_id = v.vehicle_id
)"""

STAYS_ONLY = f"WITH {READABLE_STAYS.strip()}"

# Report rows entering 2025-01-23 .. 2025-01-30, full layout.
DEFAULT_RANGE_ROWS = (
    "report AS (SELECT stay_id, plate, vehicle_type, entry_ts, exit_ts, hours, fee FROM details "
    "WHERE entry_ts >= TIMESTAMP '2025-01-23' AND entry_ts < TIMESTAMP '2025-01-31')"
)

STAY_DETAILS_SQL = f"{DETAILS} SELECT * FROM details"

STAY_HOURS_SQL = f"""{STAYS_ONLY}
SELECT stay_id, entry_ts, exit_ts, (epoch_us(exit_ts) - epoch_us(entry_ts)) / 3.6e9 AS hours FROM stays"""

PRICE_STAYS_AT_5_SQL = f"""{STAYS_ONLY}
SELECT stay_id, (epoch_us(exit_ts) - epoch_us(entry_ts)) / 1e6 / 3600 AS hours,
       CAST(printf('%.2f', (epoch_us(exit_ts) - epoch_us(entry_ts)) / 1e6 / 3600 * 5.0) AS DECIMAL(18,2)) AS fee
FROM stays WHERE exit_ts IS NOT NULL"""

DAILY_REPORT_SQL = f"""{DETAILS}
SELECT stay_id, plate, vehicle_type, entry_ts, exit_ts, hours, fee FROM details
WHERE entry_ts >= TIMESTAMP '2025-01-15' AND entry_ts < TIMESTAMP '2025-01-16'"""

MONTHLY_REPORT_SQL = f"""{DETAILS}
SELECT stay_id, plate, vehicle_type, entry_ts, exit_ts, hours, fee FROM details
WHERE entry_ts >= TIMESTAMP '2024-12-01' AND entry_ts < TIMESTAMP '2025-01-01'"""

RANGE_REPORT_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS} SELECT * FROM report"""

RANGE_REPORT_COMPACT_SQL = f"""{DETAILS}
SELECT stay_id, plate, model, entry_ts, exit_ts, fee FROM details
WHERE entry_ts >= TIMESTAMP '2025-01-23' AND entry_ts < TIMESTAMP '2025-01-31'"""

FILTERED_REPORT_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS}
SELECT row_number() OVER (ORDER BY entry_ts DESC, stay_id) AS position, * FROM report"""

STAY_HISTORY_SQL = f"""{DETAILS}
SELECT row_number() OVER (ORDER BY entry_ts, stay_id) AS position, stay_id, plate, model, entry_ts, exit_ts, fee
FROM details"""

OPEN_STAYS_SQL = f"""{STAYS_ONLY} SELECT stay_id, vehicle_id, entry_ts FROM stays WHERE exit_ts IS NULL"""

PARKED_VEHICLES_SQL = f"""WITH {READABLE_STAYS.strip()}, {VEHICLES.strip()}
SELECT s.stay_id, v.plate, v.model, v.color, v.vehicle_type, s.entry_ts, strftime(s.entry_ts, '%d/%m %H:%M') AS entry_text
FROM stays s JOIN vehicles v ON s.vehicle_id = v.vehicle_id WHERE s.exit_ts IS NULL"""

ENTRIES_ON_DAY_SQL = f"""{STAYS_ONLY}
SELECT DATE '2025-01-15' AS day, count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-01-15') AS entries FROM stays"""

EXITS_ON_DAY_SQL = f"""{STAYS_ONLY}
SELECT DATE '2025-01-15' AS day, count(*) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-01-15') AS exits FROM stays"""

REVENUE_ON_DAY_SQL = f"""{STAYS_ONLY}
SELECT DATE '2025-01-15' AS day,
       CAST(coalesce(sum(fee) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-01-15'), 0) AS DECIMAL(18,2)) AS revenue
FROM stays"""

OCCUPANCY_SQL = f"""{STAYS_ONLY} SELECT count(*) FILTER (WHERE exit_ts IS NULL) AS occupancy FROM stays"""

DASHBOARD_SQL = f"""{STAYS_ONLY}
SELECT DATE '2025-01-15' AS day,
       count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-01-15') AS entries,
       count(*) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-01-15') AS exits,
       CAST(coalesce(sum(fee) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-01-15'), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE exit_ts IS NULL) AS occupancy
FROM stays"""

DAY_MOVEMENT_SQL = f"""{STAYS_ONLY}
SELECT 'Entradas' AS label, count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-01-15') AS stays FROM stays
UNION ALL
SELECT 'Saídas', count(*) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-01-15') FROM stays"""

REVENUE_GOAL_SQL = f"""{STAYS_ONLY},
rev AS (SELECT CAST(coalesce(sum(fee) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-01-15'), 0) AS DECIMAL(18,2)) AS r FROM stays),
parts AS (
  SELECT 'Faturado' AS label, r AS amount, r + greatest(100 - r, 0) AS whole FROM rev WHERE r > 0
  UNION ALL
  SELECT 'Restante', CAST(greatest(100 - r, 0) AS DECIMAL(18,2)), r + greatest(100 - r, 0) FROM rev WHERE r > 0
)
SELECT label, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(printf('%.1f', 100.0 * CAST(amount AS DOUBLE) / CAST(whole AS DOUBLE)) AS DOUBLE) AS share
FROM parts"""

REVENUE_BY_ENTRY_DAY_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS}
SELECT CAST(entry_ts AS DATE) AS entry_day, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS revenue
FROM report GROUP BY 1 ORDER BY 1"""

TYPE_DISTRIBUTION_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS},
counts AS (SELECT vehicle_type, count(*) AS stays FROM report WHERE vehicle_type IS NOT NULL GROUP BY 1)
SELECT vehicle_type, stays,
       CAST(printf('%.1f', 100.0 * stays / sum(stays) OVER ()) AS DOUBLE) AS share
FROM counts ORDER BY stays DESC, vehicle_type"""

AVG_HOURS_BY_ENTRY_DAY_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS}
SELECT CAST(entry_ts AS DATE) AS entry_day, avg(hours) AS mean_hours FROM report GROUP BY 1 ORDER BY 1"""

REPORT_TOTALS_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS}
SELECT count(*) AS stay_count, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS revenue FROM report"""

DASHBOARD_BY_DAY_SQL = f"""{STAYS_ONLY},
bounds AS (
  SELECT least(min(CAST(entry_ts AS DATE)), min(CAST(exit_ts AS DATE))) AS lo,
         greatest(max(CAST(entry_ts AS DATE)), max(CAST(exit_ts AS DATE))) AS hi FROM stays
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds WHERE lo IS NOT NULL),
ent AS (SELECT CAST(entry_ts AS DATE) AS day, count(*) AS n FROM stays GROUP BY 1),
ext AS (SELECT CAST(exit_ts AS DATE) AS day, count(*) AS n, sum(fee) AS r FROM stays WHERE exit_ts IS NOT NULL GROUP BY 1)
SELECT d.day, coalesce(ent.n, 0) AS entries, coalesce(ext.n, 0) AS exits,
       CAST(coalesce(ext.r, 0) AS DECIMAL(18,2)) AS revenue
FROM days d LEFT JOIN ent ON d.day = ent.day LEFT JOIN ext ON d.day = ext.day"""

OCCUPANCY_AT_DAY_END_SQL = f"""WITH daily AS ({DASHBOARD_BY_DAY_SQL})
SELECT day, CAST(sum(entries) OVER (ORDER BY day) - sum(exits) OVER (ORDER BY day) AS BIGINT) AS parked FROM daily"""

REVENUE_BY_EXIT_DAY_SQL = f"""{STAYS_ONLY}
SELECT CAST(exit_ts AS DATE) AS exit_day, count(*) AS stays, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS revenue
FROM stays WHERE exit_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

MONTHLY_SUMMARY_SQL = f"""{DETAILS}
SELECT strftime(entry_ts, '%Y-%m') AS month, count(*) AS stay_count, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS revenue
FROM details GROUP BY 1"""

REVENUE_BY_ENTRY_DAY_AND_TYPE_SQL = f"""{DETAILS}
SELECT CAST(entry_ts AS DATE) AS entry_day, vehicle_type, count(*) AS stays,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS revenue
FROM details GROUP BY 1, 2"""

VEHICLE_STAY_SUMMARY_SQL = f"""WITH {READABLE_STAYS.strip()}, {VEHICLES.strip()}
SELECT s.vehicle_id, any_value(v.plate) AS plate, count(*) AS stays,
       count(*) FILTER (WHERE s.exit_ts IS NULL) AS open_stays,
       coalesce(sum((epoch_us(s.exit_ts) - epoch_us(s.entry_ts)) / 3.6e9), 0) AS hours,
       CAST(coalesce(sum(s.fee), 0) AS DECIMAL(18,2)) AS revenue
FROM stays s LEFT JOIN vehicles v ON s.vehicle_id = v.vehicle_id GROUP BY s.vehicle_id"""

STAY_COUNTS_FOR_DELETIONS_SQL = """
WITH asked AS (SELECT DISTINCT plate FROM deletions WHERE plate IS NOT NULL),
per_vehicle AS (SELECT veiculo_id, count(*) AS n FROM movimentacoes GROUP BY 1)
SELECT a.plate, coalesce(p.n, 0) AS stays
FROM asked a LEFT JOIN veiculos v ON v.placa = a.plate LEFT JOIN per_vehicle p ON p.veiculo_id = v.id"""

LIST_VEHICLES_SQL = """
SELECT id AS vehicle_id, placa AS plate, modelo AS model, cor AS color, tipo AS vehicle_type, proprietario AS owner FROM veiculos"""

LOAD_VEHICLE_REGISTRY_SQL = """
SELECT id AS vehicle_id, placa AS plate, modelo AS model, cor AS color, proprietario AS owner, tipo AS vehicle_type FROM veiculos"""

ADD_VEHICLE_TYPE_TO_OLD_DUMP_SQL = """
SELECT id AS vehicle_id, placa AS plate, modelo AS model, cor AS color, proprietario AS owner, 'Carro' AS vehicle_type FROM veiculos"""

LOAD_STAY_HISTORY_SQL = f"""{STAYS_ONLY} SELECT * FROM stays"""

QUARANTINE_STAY_DUMP_SQL = f"""
SELECT id AS stay_id, veiculo_id AS vehicle_id, entrada, saida,
       CASE WHEN NOT coalesce({_READABLE.format(c="entrada")}, false) THEN 'bad_entry' ELSE 'bad_exit' END AS reason
FROM movimentacoes
WHERE NOT coalesce({_READABLE.format(c="entrada")}, false)
   OR (saida IS NOT NULL AND NOT coalesce({_READABLE.format(c="saida")}, false))"""

ORPHAN_STAYS_SQL = """
SELECT id AS stay_id, veiculo_id AS vehicle_id, entrada, saida, valor_pago FROM movimentacoes m
WHERE NOT EXISTS (SELECT 1 FROM veiculos v WHERE v.id = m.veiculo_id)"""

NORMALIZE_RECORDS_SQL = """
SELECT seq, upper(plate) AS plate, upper(model) AS model, upper(color) AS color, upper(owner) AS owner, vehicle_type
FROM registrations"""

VALIDATE_REGISTRATIONS_SQL = """
SELECT seq, CASE WHEN coalesce(plate, '') = '' OR coalesce(model, '') = '' OR coalesce(color, '') = ''
                   OR coalesce(owner, '') = '' THEN 'missing_field' ELSE 'valid' END AS outcome
FROM registrations"""

FORCE_DELETE_VEHICLES_SQL = """
SELECT id AS vehicle_id, placa AS plate, modelo AS model, cor AS color, proprietario AS owner, tipo AS vehicle_type
FROM veiculos WHERE placa NOT IN (SELECT plate FROM deletions WHERE plate IS NOT NULL)"""

UPDATE_VEHICLES_SQL = """
WITH last AS (
  SELECT plate, arg_max(struct_pack(model, color, owner, vehicle_type), seq) AS e FROM edits WHERE plate IS NOT NULL GROUP BY plate
)
SELECT v.id AS vehicle_id, v.placa AS plate,
       CASE WHEN l.plate IS NULL THEN v.modelo ELSE l.e.model END AS model,
       CASE WHEN l.plate IS NULL THEN v.cor ELSE l.e.color END AS color,
       CASE WHEN l.plate IS NULL THEN v.proprietario ELSE l.e.owner END AS owner,
       CASE WHEN l.plate IS NULL THEN v.tipo ELSE l.e.vehicle_type END AS vehicle_type
FROM veiculos v LEFT JOIN last l ON l.plate = v.placa"""

DELETE_VEHICLES_SQL = """
WITH reqs AS (
  SELECT d.seq, d.plate, v.id AS vehicle_id,
         EXISTS (SELECT 1 FROM movimentacoes m WHERE m.veiculo_id = v.id) AS has_stays
  FROM deletions d LEFT JOIN veiculos v ON v.placa = d.plate
),
firsts AS (SELECT plate, min(seq) AS first_seq FROM reqs WHERE vehicle_id IS NOT NULL GROUP BY plate)
SELECT r.seq, r.plate, r.vehicle_id,
       CASE WHEN r.vehicle_id IS NULL THEN 'unknown_plate'
            WHEN r.has_stays THEN 'has_stays'
            WHEN r.seq = f.first_seq THEN 'accepted'
            ELSE 'unknown_plate' END AS outcome
FROM reqs r LEFT JOIN firsts f ON f.plate = r.plate"""

PLATE_CASE_CONFLICTS_SQL = """
SELECT upper(placa) AS upper_plate, count(*) AS vehicles, list_sort(list(id)) AS ids
FROM veiculos GROUP BY 1 HAVING count(*) > 1"""

VALIDATE_GATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM gate_events),
chk AS (
  SELECT event_id, kind, hourly_rate,
         CASE WHEN trim(hourly_rate) SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'
                   AND abs(CAST(trim(hourly_rate) AS DOUBLE)) < 1e9
              THEN CAST(trim(hourly_rate) AS DOUBLE) END AS usable,
         CASE WHEN plate IS NULL OR plate = '' THEN 'missing_plate' END AS missing
  FROM ev
)
SELECT event_id, kind,
       coalesce(missing, CASE WHEN kind = 'EXIT' AND hourly_rate IS NOT NULL AND usable IS NULL THEN 'invalid_rate' END, 'valid') AS outcome,
       CASE WHEN coalesce(missing, CASE WHEN kind = 'EXIT' AND hourly_rate IS NOT NULL AND usable IS NULL THEN 'invalid_rate' END) IS NULL
            THEN usable END AS rate
FROM chk"""

RESOLVE_PLATES_SQL = """
WITH ev AS (SELECT DISTINCT event_id, upper(plate) AS plate FROM gate_events WHERE plate IS NOT NULL AND plate <> '')
SELECT e.event_id, e.plate, v.id IS NOT NULL AS found, v.id AS vehicle_id, v.modelo AS model, v.cor AS color,
       v.proprietario AS owner, v.tipo AS vehicle_type
FROM ev e LEFT JOIN veiculos v ON v.placa = e.plate"""

UNKNOWN_PLATE_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, upper(plate) AS plate, ts FROM gate_events WHERE plate IS NOT NULL AND plate <> '')
SELECT plate, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM ev
WHERE plate NOT IN (SELECT placa FROM veiculos) GROUP BY plate"""

DEDUPE_GATE_EVENTS_SQL = """
WITH ev AS (
  SELECT event_id, any_value(ts) AS ts, any_value(plate) AS plate, any_value(kind) AS kind,
         any_value(hourly_rate) AS hourly_rate, count(*) AS copies
  FROM gate_events GROUP BY event_id
)
SELECT event_id, ts, plate, kind, hourly_rate, copies,
       coalesce(greatest((epoch_us(max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                          - epoch_us(ts)) / 1e6, 0.0), 0.0) AS late_seconds
FROM ev"""

FORMAT_REPORT_SQL = f"""{DETAILS}
SELECT stay_id, plate, vehicle_type, strftime(entry_ts, '%d/%m %H:%M') AS entry_text,
       CASE WHEN exit_ts IS NULL THEN '-' ELSE strftime(exit_ts, '%d/%m %H:%M') END AS exit_text,
       CASE WHEN hours IS NULL OR hours = 0 THEN '-' ELSE printf('%.1f', hours) || 'h' END AS hours_text,
       CASE WHEN fee IS NULL OR fee = 0 THEN '-' ELSE 'R$ ' || printf('%.2f', fee) END AS fee_text
FROM details"""

_NL = "chr(10)"

ENTRY_TICKETS_SQL = f"""WITH {READABLE_STAYS.strip()}
SELECT s.stay_id, concat_ws({_NL}, 'TICKET DE ENTRADA', 'Placa: ' || coalesce(v.placa, 'None'),
       'Modelo: ' || coalesce(v.modelo, 'None'), 'Cor: ' || coalesce(v.cor, 'None'), 'Tipo: ' || coalesce(v.tipo, 'None'),
       'Proprietário: ' || coalesce(v.proprietario, 'None'), strftime(s.entry_ts, '%d/%m/%Y %H:%M:%S')) AS ticket
FROM stays s JOIN veiculos v ON v.id = s.vehicle_id"""

FRAMED_ENTRY_TICKETS_SQL = f"""WITH {READABLE_STAYS.strip()}
SELECT s.stay_id, concat_ws({_NL}, '==== TICKET DE ENTRADA ====', 'Placa: ' || coalesce(v.placa, 'None'),
       'Modelo: ' || coalesce(v.modelo, 'None'), 'Cor: ' || coalesce(v.cor, 'None'),
       'Proprietário: ' || coalesce(v.proprietario, 'None'), 'Data/Hora: ' || strftime(s.entry_ts, '%d/%m/%Y %H:%M:%S'),
       repeat('=', 32)) AS ticket
FROM stays s JOIN veiculos v ON v.id = s.vehicle_id"""

EXIT_TICKETS_SQL = f"""WITH {READABLE_STAYS.strip()}
SELECT s.stay_id, concat_ws({_NL}, 'TICKET DE SAÍDA', 'Placa: ' || coalesce(v.placa, 'None'),
       'Valor Pago: R$ ' || printf('%.2f', s.fee), strftime(s.exit_ts, '%d/%m/%Y %H:%M:%S')) AS ticket
FROM stays s JOIN veiculos v ON v.id = s.vehicle_id WHERE s.exit_ts IS NOT NULL"""

FRAMED_EXIT_TICKETS_SQL = f"""WITH {READABLE_STAYS.strip()}
SELECT s.stay_id, concat_ws({_NL}, '==== TICKET DE SAÍDA ====', 'Placa: ' || coalesce(v.placa, 'None'),
       'Valor Pago: R$ ' || printf('%.2f', s.fee), 'Data/Hora: ' || strftime(s.exit_ts, '%d/%m/%Y %H:%M:%S'),
       repeat('=', 32)) AS ticket
FROM stays s JOIN veiculos v ON v.id = s.vehicle_id WHERE s.exit_ts IS NOT NULL"""

# The level is counted at every entry and at each midnight; the mean is the time parked within the day.
PEAK_OCCUPANCY_BY_DAY_SQL = f"""{STAYS_ONLY},
parked AS (SELECT * FROM stays WHERE exit_ts IS NULL OR exit_ts > entry_ts),
days AS (
  SELECT unnest(generate_series(least(min(entry_ts::DATE), min(exit_ts::DATE))::TIMESTAMP,
                                greatest(max(entry_ts::DATE), max(exit_ts::DATE))::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM stays
),
instants AS (SELECT d, d AS t FROM days UNION SELECT entry_ts::DATE::TIMESTAMP, entry_ts FROM parked),
levels AS (
  SELECT d, t, (SELECT count(*) FROM parked WHERE entry_ts <= t AND (exit_ts IS NULL OR t < exit_ts)) AS n FROM instants
),
means AS (
  SELECT d, sum(epoch_us(least(coalesce(exit_ts, d + INTERVAL 1 DAY), d + INTERVAL 1 DAY)) - epoch_us(greatest(entry_ts, d))) / 8.64e10 AS m
  FROM days JOIN parked ON entry_ts < d + INTERVAL 1 DAY AND (exit_ts IS NULL OR exit_ts > d) GROUP BY d
),
peaks AS (SELECT d, max(n) AS n, arg_max(t, (n, -epoch_us(t))) AS t FROM levels GROUP BY d)
SELECT d::DATE AS day, n AS peak, t AS peak_ts, coalesce(m, 0) AS mean_parked FROM peaks LEFT JOIN means USING (d)"""

EXPORT_SUMMARY_SQL = f"""{DETAILS}, {DEFAULT_RANGE_ROWS},
t AS (SELECT count(*) AS n, CAST(coalesce(sum(fee), 0) AS DECIMAL(18,2)) AS r FROM report)
SELECT 1 AS position, 'Período' AS metric, '23/01/2025 a 30/01/2025' AS value
UNION ALL SELECT 2, 'Tipo', 'Todos'
UNION ALL SELECT 3, 'Total Veículos', CAST(n AS VARCHAR) FROM t
UNION ALL SELECT 4, 'Faturamento Total', 'R$ ' || printf('%.2f', r) FROM t"""

MENU_REPORT_EXPORT_SQL = f"""{DETAILS}
SELECT 'Relatório Mensal - 12/2024' AS title, stay_id, plate, vehicle_type, entry_ts, exit_ts, hours, fee FROM details
WHERE entry_ts >= TIMESTAMP '2024-12-01' AND entry_ts < TIMESTAMP '2025-01-01'"""

PERIOD_REPORT_EXPORT_SQL = f"""WITH f AS ({FORMAT_REPORT_SQL}), {READABLE_STAYS.strip()}
SELECT row_number() OVER (ORDER BY s.entry_ts DESC, f.stay_id) AS position, f.stay_id, f.plate, f.vehicle_type,
       f.entry_text, f.exit_text, f.hours_text, f.fee_text
FROM f JOIN stays s ON s.stay_id = f.stay_id
WHERE s.entry_ts >= TIMESTAMP '2025-01-23' AND s.entry_ts < TIMESTAMP '2025-01-31'"""


def oracle_queries() -> dict[str, str]:
    """Query name to its SQL statement, for the jobs that SQL can state."""
    return {
        "peak_occupancy_by_day": PEAK_OCCUPANCY_BY_DAY_SQL,
        "stay_details": STAY_DETAILS_SQL,
        "stay_hours": STAY_HOURS_SQL,
        "price_stays": PRICE_STAYS_AT_5_SQL,
        "daily_report": DAILY_REPORT_SQL,
        "monthly_report": MONTHLY_REPORT_SQL,
        "range_report": RANGE_REPORT_SQL,
        "range_report_compact": RANGE_REPORT_COMPACT_SQL,
        "filtered_report": FILTERED_REPORT_SQL,
        "stay_history": STAY_HISTORY_SQL,
        "open_stays": OPEN_STAYS_SQL,
        "parked_vehicles": PARKED_VEHICLES_SQL,
        "entries_on_day": ENTRIES_ON_DAY_SQL,
        "exits_on_day": EXITS_ON_DAY_SQL,
        "revenue_on_day": REVENUE_ON_DAY_SQL,
        "occupancy": OCCUPANCY_SQL,
        "dashboard": DASHBOARD_SQL,
        "startup_dashboard": DASHBOARD_SQL,
        "day_movement": DAY_MOVEMENT_SQL,
        "revenue_goal": REVENUE_GOAL_SQL,
        "revenue_by_entry_day": REVENUE_BY_ENTRY_DAY_SQL,
        "type_distribution": TYPE_DISTRIBUTION_SQL,
        "avg_hours_by_entry_day": AVG_HOURS_BY_ENTRY_DAY_SQL,
        "report_totals": REPORT_TOTALS_SQL,
        "dashboard_by_day": DASHBOARD_BY_DAY_SQL,
        "occupancy_at_day_end": OCCUPANCY_AT_DAY_END_SQL,
        "revenue_by_exit_day": REVENUE_BY_EXIT_DAY_SQL,
        "monthly_summary": MONTHLY_SUMMARY_SQL,
        "revenue_by_entry_day_and_type": REVENUE_BY_ENTRY_DAY_AND_TYPE_SQL,
        "vehicle_stay_summary": VEHICLE_STAY_SUMMARY_SQL,
        "stay_counts": STAY_COUNTS_FOR_DELETIONS_SQL,
        "list_vehicles": LIST_VEHICLES_SQL,
        "load_vehicle_registry": LOAD_VEHICLE_REGISTRY_SQL,
        "add_vehicle_type": ADD_VEHICLE_TYPE_TO_OLD_DUMP_SQL,
        "load_stay_history": LOAD_STAY_HISTORY_SQL,
        "quarantine_stay_dump": QUARANTINE_STAY_DUMP_SQL,
        "orphan_stays": ORPHAN_STAYS_SQL,
        "normalize_records": NORMALIZE_RECORDS_SQL,
        "validate_registrations": VALIDATE_REGISTRATIONS_SQL,
        "force_delete_vehicles": FORCE_DELETE_VEHICLES_SQL,
        "update_vehicles": UPDATE_VEHICLES_SQL,
        "delete_vehicles": DELETE_VEHICLES_SQL,
        "plate_case_conflicts": PLATE_CASE_CONFLICTS_SQL,
        "validate_gate_events": VALIDATE_GATE_EVENTS_SQL,
        "resolve_plates": RESOLVE_PLATES_SQL,
        "unknown_plate_report": UNKNOWN_PLATE_REPORT_SQL,
        "dedupe_gate_events": DEDUPE_GATE_EVENTS_SQL,
        "format_report": FORMAT_REPORT_SQL,
        "entry_tickets": ENTRY_TICKETS_SQL,
        "framed_entry_tickets": FRAMED_ENTRY_TICKETS_SQL,
        "exit_tickets": EXIT_TICKETS_SQL,
        "framed_exit_tickets": FRAMED_EXIT_TICKETS_SQL,
        "export_summary": EXPORT_SUMMARY_SQL,
        "menu_report_export": MENU_REPORT_EXPORT_SQL,
        "period_report_export": PERIOD_REPORT_EXPORT_SQL,
    }
