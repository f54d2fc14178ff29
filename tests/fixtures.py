"""Small made-up source tables for unit tests (all rows are invented)."""

from __future__ import annotations

import datetime as dt

from screenflat.sources.tables import SOURCE_SCHEMAS, Sources

T = dt.datetime


def make_sources(spark, flat_obs=(), flat_lab_obs=(), person=(), person_attribute=(), clinic_location=(),
                 flat_orders=(), encounter=(), flat_log=(), build_queue=()) -> Sources:
    def df(name, rows):
        return spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name])

    return Sources(
        flat_obs=df("flat_obs", flat_obs),
        flat_lab_obs=df("flat_lab_obs", flat_lab_obs),
        person=df("person", person),
        person_attribute=df("person_attribute", person_attribute),
        clinic_location=df("clinic_location", clinic_location),
        flat_orders=df("flat_orders", flat_orders),
        encounter=df("encounter", encounter),
        flat_log=df("flat_log", flat_log),
        build_queue=df("build_queue", build_queue),
    )


def obs_row(encounter_id, when, form, location, obs, obs_datetimes=None, person_id=1, created=None):
    return (person_id, encounter_id * 10, encounter_id, when, form, location, obs, obs_datetimes,
            created or when + dt.timedelta(hours=2))


def person_row(person_id, birthdate):
    return (person_id, "F", birthdate, None, T(2010, 1, 1), None, None)


def location_row(location_id):
    return (location_id, f"loc-{location_id}", f"Clinic {location_id}", 0)


def worked_example(spark) -> Sources:
    """One patient's screening, dysplasia and pathology visits, a lab on the
    dysplasia day, an encounter of another form and one at an unknown place."""
    return make_sources(
        spark,
        flat_obs=[
            obs_row(101, T(2024, 1, 10, 9), 69, 1,
                    "!!1839=1246!! ## !!6709=703!! ## !!9434=703!! ## !!10402=9434!! ## !!10402=2322!! ## "
                    "!!5624=3!! ## !!5096=2024-02-10!!"),
            obs_row(102, T(2024, 2, 12, 8), 70, 2, "!!7477=7474!! ## !!7381=703!! ## !!5096=2024-03-01!!",
                    "!!7381=2024-01-10!!"),
            obs_row(103, T(2024, 3, 5, 10), 147, 1, "!!7645=7216!! ## !!7645=7424!!"),
            obs_row(105, T(2024, 3, 20, 10), 1, 1, "!!6709=664!!"),
            obs_row(104, T(2024, 4, 1, 11), 69, 99, "!!5096=2025-04-01!!"),
        ],
        flat_lab_obs=[(1, 901, T(2024, 2, 12, 15), 99999, "!!856=40!!", T(2024, 2, 12, 16))],
        person=[person_row(1, dt.date(1984, 7, 1))],
        clinic_location=[location_row(1), location_row(2)],
    )
