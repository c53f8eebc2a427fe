"""Column expressions built from Spark's own functions (no Python UDFs)."""

from snapdiff.functions.json import (
    first_array_value,
    json_array,
    json_boolean,
    json_doc,
    json_integer,
    json_matches,
    json_number,
    json_object,
    json_string,
    json_type,
)
from snapdiff.functions.messages import alert_id, alert_text, plural
from snapdiff.functions.numeric import safe_int, strict_greatest
from snapdiff.functions.text import endpoint_account_name, url_file_name

__all__ = [
    "alert_id", "alert_text", "endpoint_account_name", "first_array_value", "json_array",
    "json_boolean", "json_doc", "json_integer", "json_matches", "json_number", "json_object",
    "json_string", "json_type",
    "plural", "safe_int", "strict_greatest", "url_file_name",
]
