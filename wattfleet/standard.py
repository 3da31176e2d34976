"""Built-in catalogs for the standard three-phase meter, for installations without catalog tables.

Names, numbers and register addresses are defined by the meter's protocol. They follow a regular pattern, which this
module uses to generate the 167 measures.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

from wattfleet.catalog import (
    WORDS_PER_FLOAT,
    PHASES,
    STATE_GROUP,
    Catalog,
    Coil,
    Measure,
)

# Instantaneous quantities: (symbol, phase suffixes, description, unit, signed, integer register word count).
INSTANT_QUANTITIES = (
    ("V", ("1N", "2N", "3N", "12", "23", "31", "SYS"), "voltage", "V", False, 2),
    ("A", ("1", "2", "3", "N", "SYS"), "current", "A", True, 2),
    ("PF", ("1", "2", "3", "SYS"), "power factor", None, True, 1),
    ("P", ("1", "2", "3", "SYS"), "active power", "W", True, 3),
    ("S", ("1", "2", "3", "SYS"), "apparent power", "VA", True, 3),
    ("Q", ("1", "2", "3", "SYS"), "reactive power", "var", True, 3),
)

# Energy counters: (symbol, inductive or capacitive load, description). Values are in Wh, VAh and varh.
COUNTER_QUANTITIES = (
    ("kWh", "", "active energy"),
    ("kVAh", "L", "apparent energy under inductive load"),
    ("kVAh", "C", "apparent energy under capacitive load"),
    ("kvarh", "L", "reactive energy under inductive load"),
    ("kvarh", "C", "reactive energy under capacitive load"),
)

# Counter directions: (sign in the symbolic code, CSV code suffix, description).
IMPORT_EXPORT_DIRECTIONS = (("+", "imp", "taken in"), ("-", "exp", "given out"))
BALANCE_DIRECTIONS = (("", "BIL", "taken in less given out"),)

# One CSV header deviates from the naming pattern by containing a space.
IRREGULAR_CSV_CODES = {"kWhSYS_exp": "kWh SYS_exp"}

# The 40 alarm bits starting at bit 0, eight per line; "-" is reserved. O = over, U = under, V = voltage, I = current.
ALARM_BITS = """
    OV∑  OV1  OV2  OV3  UV∑  UV1  UV2  UV3
    OV12 OV23 OV31 UV12 UV23 UV31 -    COM
    UI3  UIN  -    -    -    -    -    -
    OI∑  OI1  OI2  OI3  OIN  UI∑  UI1  UI2
    F    -    -    -    -    -    -    -
""".split()


class _MeasureSpec(NamedTuple):
    """A measure definition before its API number and register addresses are assigned."""

    code: str
    csv_code: str
    descr: str
    unit: str | None = None
    phases: Sequence[str] = ("sys",)
    is_signed: bool = False
    int_words: int = 1
    int_divisor: int = 1


def build_standard_catalog() -> Catalog:
    state_specs = (
        _MeasureSpec("at", "ACTUAL_TARIFF_(EC)", "tariff in force"),
        _MeasureSpec(
            "psv",
            "PRI_S(EC)_VALUE_(EC)",
            "side of the current transformer that values refer to",
        ),
    )
    # Register banks: (group, first integer address, first float address, measure specs in address order).
    banks = (
        ("real_time", 0x000, 0x1000, _iter_instant_specs()),
        (
            "total",
            0x100,
            0x1100,
            _iter_counter_specs(
                PHASES, IMPORT_EXPORT_DIRECTIONS, "", "", "all tariffs"
            ),
        ),
        (
            "tariff1",
            0x200,
            0x1200,
            _iter_counter_specs(
                PHASES, IMPORT_EXPORT_DIRECTIONS, "_t1", "T1", "tariff 1"
            ),
        ),
        (
            "tariff2",
            0x300,
            0x1300,
            _iter_counter_specs(
                PHASES, IMPORT_EXPORT_DIRECTIONS, "_t2", "T2", "tariff 2"
            ),
        ),
        (
            "partial",
            0x400,
            0x1400,
            _iter_counter_specs(
                ["sys"],
                IMPORT_EXPORT_DIRECTIONS,
                "_prtl",
                "PAR",
                "since the last start",
            ),
        ),
        (
            "balance",
            0x41E,
            0x1414,
            _iter_counter_specs(["sys"], BALANCE_DIRECTIONS, "", "", "all tariffs"),
        ),
        (STATE_GROUP, 0x50B, None, state_specs),
    )
    measures: list[Measure] = []
    for group, int_addr, first_float_addr, specs in banks:
        for index, spec in enumerate(specs):
            measures.append(
                Measure(
                    measure=re.sub(r"[ ()]", "", spec.csv_code).lower(),
                    api_no=len(measures),
                    measure_group=group,
                    int_addr=int_addr,
                    ieee_addr=(
                        None
                        if first_float_addr is None
                        else first_float_addr + WORDS_PER_FLOAT * index
                    ),
                    **spec._asdict(),
                )
            )
            int_addr += spec.int_words
    return Catalog(measures)


def build_standard_coils() -> list[Coil]:
    catalog = build_standard_catalog()
    coils = []
    for bit_no, code in enumerate(ALARM_BITS):
        if code == "COM":
            coils.append(Coil(code, bit_no, "data link in use", None))
        elif code == "F":
            coils.append(Coil(code, bit_no, "frequency outside its limits", "f"))
        elif code != "-":
            monitored_measure = catalog.find(code[1:].replace("I", "A"))
            direction = "above" if code.startswith("O") else "below"
            coils.append(
                Coil(
                    code,
                    bit_no,
                    f"{monitored_measure.descr}, {direction} its limit",
                    monitored_measure.measure,
                )
            )
    return coils


def _iter_instant_specs() -> Iterator[_MeasureSpec]:
    for (
        symbol,
        phase_suffixes,
        quantity,
        unit,
        is_signed,
        int_words,
    ) in INSTANT_QUANTITIES:
        for suffix in phase_suffixes:
            phases = re.findall(r"\d", suffix)
            code = symbol + ("".join(phases) or suffix.replace("SYS", "∑"))
            descr = f"{quantity}, {'neutral' if suffix == 'N' else _describe_phases(phases or ['sys'])}"
            yield _MeasureSpec(
                code,
                symbol + suffix,
                descr,
                unit,
                phases or ["sys"],
                is_signed,
                int_words,
                1000,
            )
    yield _MeasureSpec("F", "F", "mains frequency", "Hz", int_divisor=1000)
    yield _MeasureSpec("ps", "PHASE_SEQ", "order of the phases")


def _iter_counter_specs(
    phases: Sequence[str],
    directions: Sequence[tuple[str, str, str]],
    code_suffix: str,
    csv_tag: str,
    scope: str,
) -> Iterator[_MeasureSpec]:
    for (symbol, load, quantity), (sign, csv_suffix, direction), phase in product(
        COUNTER_QUANTITIES, directions, phases
    ):
        csv_code = "_".join(
            filter(None, [symbol + phase.upper(), load, csv_tag, csv_suffix])
        )
        yield _MeasureSpec(
            code=sign
            + "-".join(filter(None, [symbol + phase.replace("sys", "∑"), load]))
            + code_suffix,
            csv_code=IRREGULAR_CSV_CODES.get(csv_code, csv_code),
            descr=f"{quantity} {direction}, {_describe_phases([phase])}, {scope}",
            unit=symbol.removeprefix("k"),
            phases=[phase],
            is_signed=not sign,
            int_words=3,
            int_divisor=10,
        )


def _describe_phases(phases: Sequence[str]) -> str:
    return "whole system" if "sys" in phases else "phase " + " to ".join(phases)
