"""Declared schemas of the raw zone.

Raw inputs are read with these schemas, never inferred: inference costs a full
extra pass over the data and drifts with the content.
"""

from pyspark.sql import types as T

# The twelve fields of one flight-tracking record, in the order the tracking
# service returns them.
FLIGHT_RECORD_FIELDS = [
    ("icao24", T.StringType()),
    ("firstSeen", T.LongType()),
    ("estDepartureAirport", T.StringType()),
    ("lastSeen", T.LongType()),
    ("estArrivalAirport", T.StringType()),
    ("callsign", T.StringType()),
    ("estDepartureAirportHorizDistance", T.LongType()),
    ("estDepartureAirportVertDistance", T.LongType()),
    ("estArrivalAirportHorizDistance", T.LongType()),
    ("estArrivalAirportVertDistance", T.LongType()),
    ("departureAirportCandidatesCount", T.IntegerType()),
    ("arrivalAirportCandidatesCount", T.IntegerType()),
]

FLIGHT_RECORD_COLUMNS = [name for name, _ in FLIGHT_RECORD_FIELDS]

FLIGHT_RECORD = T.StructType([T.StructField(n, t) for n, t in FLIGHT_RECORD_FIELDS])

# Landing columns added by the collectors around each record.
FLIGHT_LANDING_COLUMNS = ["direction", "airport", "extracted_at", "source_file"]

_S = T.StringType()
_L = T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


_PLACE = _struct(("airportCode", _S), ("date", _S))

OFFER_SEGMENT = _struct(
    ("departure", _PLACE),
    ("arrival", _PLACE),
    ("airlineCode", _S),
    ("flightId", _S),
    ("operatedBy", _S),
    ("operatingFlightId", _S),  # only on pages that name the operating flight
    ("cabinType", _S),
    ("equipmentCode", _S),
    ("duration", _S),
    ("nightFlight", T.BooleanType()),
    ("daysDifference", _L),
)

OFFER_ROUTE = _struct(
    ("choice", _L),
    ("duration", _S),
    ("segments", T.ArrayType(OFFER_SEGMENT)),
)

OFFER_ROUTE_CHOICE = _struct(("routes", T.ArrayType(OFFER_ROUTE)))

OFFER_ITEM = _struct(
    ("detailType", _S),
    (
        "item",
        _struct(
            ("id", _S),
            ("itemType", _S),
            ("airlines", T.ArrayType(_S)),
            (
                "priceDetail",
                _struct(
                    ("adultTotal", _L),
                    ("currencyCode", _S),
                    ("mainFare", _struct(("amount", _L))),
                ),
            ),
            ("routeChoices", T.ArrayType(OFFER_ROUTE_CHOICE)),
        ),
    ),
)

PAGINATION = _struct(
    ("currentPage", _L),
    ("itemsCount", _L),
    ("itemsPerPage", _L),
    ("pageCount", _L),
)

# Name of the field that receives a body which is not a JSON object.
CORRUPT_BODY = "_corrupt_body"

# The narrow part of an offer response page that the jobs read.  Everything
# else in the body (currencies, A/B flags, reviews, ...) is skipped by the
# parser instead of being materialised.
OFFER_PAGE = _struct(
    ("searchId", _S),
    ("origin", _struct(("airportCode", _S))),
    ("destination", _struct(("airportCode", _S))),
    ("pagination", PAGINATION),
    ("items", T.ArrayType(OFFER_ITEM)),
    (CORRUPT_BODY, _S),
)
