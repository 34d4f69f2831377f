"""Column expressions for the client, request and response fields of a log record."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from logwake.schemas import RECORD_FIELDS

# Values that servers log for an unknown user or IP address.
PLACEHOLDERS = ("", "-", "unknown")

# Three tokens separated by single spaces; the group captures the path without its query string.
_REQUEST_LINE = r"\A[^ ]++ (/[^ ?]*+)[^ ]*+ [^ ]++\z"


def request_path(request: Column | str = "http_request") -> Column:
    """Extract the undecoded path, without the query string; null if the request line is malformed."""
    return F.nullif(F.regexp_extract(request, _REQUEST_LINE, 1), F.lit(""))


def query_parameter(name: str) -> Column:
    """Extract the first undecoded value of a query parameter from a well-formed request; empty if absent."""
    query_string = F.regexp_extract("http_request", r"\A[^ ]++ [^ ?]*+\?([^ ]*+)", 1)
    return F.regexp_extract(query_string, rf"(?:\A|&)\Q{name}\E=([^&]*+)", 1)


def agent_family(user_agent: Column | str = "user_agent") -> Column:
    """Extract the ASCII-lowercased browser or crawler name without its version; 'unknown' if missing."""
    name = F.trim(F.substring_index(user_agent, "/", 1))
    return F.when(name.isin("", "-"), "unknown").otherwise(
        F.translate(name, ascii_uppercase, ascii_lowercase)
    )


def is_placeholder(column: str) -> Column:
    """Check whether a user id or IP address is a placeholder for an unknown value."""
    return F.col(column).isin(*PLACEHOLDERS)


def is_success() -> Column:
    """Check whether the response is a success or redirect (2xx or 3xx)."""
    return F.col("http_response").between(200, 399)


def is_client_error() -> Column:
    """Check whether the response is a client error (4xx)."""
    return F.col("http_response").between(400, 499)


def is_server_error() -> Column:
    """Check whether the response is a server error (5xx)."""
    return F.col("http_response").between(500, 599)


def bytes_served() -> Column:
    """Return the response size, treating an unknown (negative) size as zero."""
    return F.greatest(F.col("num_bytes"), F.lit(0))


def record_digest() -> Column:
    """Compute the 32-byte SHA-256 digest of the record's nine fields."""
    # Adding zero normalises -0.0 to 0.0; the two are equal but serialise differently.
    fields = [
        (F.col(name) + 0.0).alias(name) if name in ("lat", "lng") else name
        for name in RECORD_FIELDS
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
