"""Molar masses, unit codes and the conversion of pollutant concentrations to micrograms per cubic meter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Molar masses (g/mol) of the seventeen pollutants converted from ppb Carbon, keyed by parameter
# name exactly as the monitoring data spells it.
MOLAR_MASSES = {
    "cis-13-Dichloropropene": 111,
    "Benzene": 78,
    "Tetrachloroethylene": 165,
    "Ethylene dichloride": 99,
    "Chloroform": 119,
    "12-Dichloropropane": 113,
    "Trichloroethylene": 131,
    "Acetaldehyde": 44,
    "1122-Tetrachloroethane": 168,
    "Vinyl chloride": 62,
    "Acrolein - Verified": 56,
    "Carbon tetrachloride": 154,
    "Dichloromethane": 85,
    "Acrolein - Unverified": 56,
    "Ethylene dibromide": 99,
    "13-Butadiene": 54,
    "trans-13-Dichloropropene": 113,
}

# Unit descriptions as stored, and the short codes they are labelled with
# (both microgram units are labelled 'mg/m3').
MICROGRAMS_25C = "Micrograms/cubic meter (25 C)"
MICROGRAMS_LC = "Micrograms/cubic meter (LC)"
PPB_CARBON = "Parts per billion Carbon"
NANOGRAMS_25C = "Nanograms/cubic meter (25 C)"
UNIT_CODES = {
    MICROGRAMS_25C: "mg/m3",
    MICROGRAMS_LC: "mg/m3",
    PPB_CARBON: "ppb",
    NANOGRAMS_25C: "ng/m3",
}

# ppb Carbon to micrograms per cubic meter: 0.0409 x value x molar mass.
PPB_TO_UG_FACTOR = 0.0409


def _literal_map(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def molar_mass_or_null(parameter_name: Column, masses: dict | None = None) -> Column:
    """The molar mass of a listed pollutant, null for any other name."""
    return F.try_element_at(_literal_map(masses or MOLAR_MASSES), parameter_name)


def molar_mass(parameter_name: Column, masses: dict | None = None, default: int = 0) -> Column:
    """The molar mass of a listed pollutant, ``default`` for any other name."""
    return F.coalesce(molar_mass_or_null(parameter_name, masses), F.lit(default))


def unit_code(units_of_measure: Column) -> Column:
    """Short unit code for the four converted units; null for any other unit."""
    expr = None
    for unit, code in UNIT_CODES.items():
        expr = (F.when if expr is None else expr.when)(units_of_measure == unit, F.lit(code))
    return expr


def concentration_ug_m3(units_of_measure: Column, value: Column, parameter_name: Column,
                        masses: dict | None = None) -> Column:
    """Concentration in micrograms per cubic meter.

    ppb Carbon needs a listed molar mass; microgram units pass through; nanograms divide by 1000;
    any other unit, or a null value, gives null.
    """
    mass = molar_mass_or_null(parameter_name, masses)
    return (
        F.when(units_of_measure == PPB_CARBON, F.lit(PPB_TO_UG_FACTOR) * value * mass)
        .when(units_of_measure.isin(MICROGRAMS_25C, MICROGRAMS_LC), value)
        .when(units_of_measure == NANOGRAMS_25C, value / F.lit(1000.0))
        .otherwise(F.lit(None).cast("double"))
    )
