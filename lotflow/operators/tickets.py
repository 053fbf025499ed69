"""Entry and exit tickets as text, one per stay or accepted gate event.

A ticket is stamped with the stay's own entry or exit time, so printing again
gives the same ticket. Registry values print as stored; a missing value
prints as ``None``, as the desk printer did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotflow.functions.money import two_decimals
from lotflow.functions.times import ticket_text

RULE = "=" * 32


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def _lines(*parts: Column) -> Column:
    # NULL lines are left out, which is how an absent fee line disappears.
    return F.concat_ws("\n", *parts)


def entry_ticket(plate: Column, model: Column, color: Column, vtype: Column, owner: Column, ts: Column, framed: bool = False) -> Column:
    """Entry ticket text; the framed layout has ruled heading, no type line and a labelled time."""
    if framed:
        return _lines(
            F.lit("==== TICKET DE ENTRADA ===="),
            F.concat(F.lit("Placa: "), _shown(plate)),
            F.concat(F.lit("Modelo: "), _shown(model)),
            F.concat(F.lit("Cor: "), _shown(color)),
            F.concat(F.lit("Proprietário: "), _shown(owner)),
            F.concat(F.lit("Data/Hora: "), ticket_text(ts)),
            F.lit(RULE),
        )
    return _lines(
        F.lit("TICKET DE ENTRADA"),
        F.concat(F.lit("Placa: "), _shown(plate)),
        F.concat(F.lit("Modelo: "), _shown(model)),
        F.concat(F.lit("Cor: "), _shown(color)),
        F.concat(F.lit("Tipo: "), _shown(vtype)),
        F.concat(F.lit("Proprietário: "), _shown(owner)),
        ticket_text(ts),
    )


def exit_ticket(plate: Column, fee: Column, ts: Column, framed: bool = False) -> Column:
    """Exit ticket text; a zero fee prints 'R$ 0.00' and a NULL fee drops the line."""
    fee_line = F.when(fee.isNotNull(), F.concat(F.lit("Valor Pago: R$ "), two_decimals(fee)))
    if framed:
        return _lines(
            F.lit("==== TICKET DE SAÍDA ===="),
            F.concat(F.lit("Placa: "), _shown(plate)),
            fee_line,
            F.concat(F.lit("Data/Hora: "), ticket_text(ts)),
            F.lit(RULE),
        )
    return _lines(F.lit("TICKET DE SAÍDA"), F.concat(F.lit("Placa: "), _shown(plate)), fee_line, ticket_text(ts))


def entry_tickets(stays: DataFrame, vehicles: DataFrame, framed: bool = False) -> DataFrame:
    """One entry ticket per stay of a registered vehicle."""
    joined = stays.select("stay_id", "vehicle_id", "entry_ts").join(vehicles, "vehicle_id", "inner")
    t = entry_ticket(F.col("plate"), F.col("model"), F.col("color"), F.col("vehicle_type"), F.col("owner"), F.col("entry_ts"), framed)
    return joined.select("stay_id", t.alias("ticket"))


def exit_tickets(stays: DataFrame, vehicles: DataFrame, framed: bool = False) -> DataFrame:
    """One exit ticket per closed stay of a registered vehicle."""
    closed = stays.filter(F.col("exit_ts").isNotNull()).select("stay_id", "vehicle_id", "exit_ts", "fee")
    joined = closed.join(vehicles.select("vehicle_id", "plate"), "vehicle_id", "inner")
    return joined.select("stay_id", exit_ticket(F.col("plate"), F.col("fee"), F.col("exit_ts"), framed).alias("ticket"))


def gate_tickets(events: DataFrame, exit_links: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The ticket of every accepted gate event, from a gate run's events and exit links.

    Entries print the registry's values; exits print the fee of the stay they closed.
    """
    acc = events.filter(F.col("outcome") == F.lit("accepted")).select("event_id", "ts", "kind", "vehicle_id")
    withfee = acc.join(exit_links.select("event_id", "fee"), "event_id", "left")
    joined = withfee.join(vehicles, "vehicle_id", "inner")
    ticket = F.when(
        F.col("kind") == F.lit("ENTRY"),
        entry_ticket(F.col("plate"), F.col("model"), F.col("color"), F.col("vehicle_type"), F.col("owner"), F.col("ts")),
    ).otherwise(exit_ticket(F.col("plate"), F.col("fee"), F.col("ts")))
    return joined.select("event_id", "kind", ticket.alias("ticket"))
