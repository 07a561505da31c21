"""JSON codec for file records and events.

Decoding is strict in the way an object decoder bound to a fixed record class
is strict: unknown or wrongly cased field names, objects or arrays where text
is expected, blank text, invalid UTF-8, broken JSON and integers beyond their
width are rejected; numbers and booleans are accepted as text, a fraction is
truncated toward zero for an integer field, and a string holding a plain
integer is accepted for one.  Text after the first object is ignored and a
repeated field keeps its last value.

Everything is built from Spark's own JSON functions, so the work stays in
the JVM.  Plain ``from_json`` is too lenient on its own (it accepts unknown
fields, empty text and objects in string fields), so decoding adds three
checks: ``json_object_keys`` reads the field names; a text parse shows each
value's text, and only a value whose text starts like an object or array, or
a size that is not a plain integer, is looked up again in a variant parse
that tells the JSON types apart -- clean values never pay for it; typed
schemas enforce the shape of an event (an object ``filelist`` holding an
array of objects ``file``).

Each parse is materialized once as a column through a one-row ``inline``
generator: a filter on the decoded result (the usual next step) then stays
above it instead of being rewritten into a condition that repeats the parse.
The expressions are SQL text, which Spark parses in one call per step.

Most values are compact JSON with every field in declared order, as
:func:`encode_file` and :func:`encode_event` write it.  Such a value is equal to
the encoding of what a plain typed parse reads from it, which proves that the
strict rules accept it and give the same result; only the others go through
the checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import EVENT_TYPE, FILE_FIELDS, FILE_TYPE

FILE_DDL = FILE_TYPE.simpleString()
EVENT_DDL = EVENT_TYPE.simpleString()

# Options of every parse: no single quotes, unquoted names, comments or
# NaN/Infinity, which a default strict JSON decoder refuses, plus a column
# that marks broken text.
_PARSE_OPTIONS = (
    "map('mode', 'PERMISSIVE', 'allowSingleQuotes', 'false', "
    "'allowNonNumericNumbers', 'false', 'allowUnquotedFieldNames', 'false', "
    "'allowComments', 'false', 'columnNameOfCorruptRecord', '_corrupt')"
)
_FILE_VARIANT_SCHEMA = ", ".join(f"{f} variant" for f in FILE_FIELDS) + ", _corrupt string"
_EVENT_FIELDS = ("name", "eventType", "filelist")
_FILELIST_FIELDS = ("size", "file")

# JSON white space: space, tab, carriage return and line feed.
_JSON_WS = "' \\t\\r\\n'"
_PLAIN_INTEGER = "'^[+-]?[0-9]+$'"


def _names(names: tuple[str, ...]) -> str:
    return "array(" + ", ".join(f"'{n}'" for n in names) + ")"


def materialize(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add the SQL expression ``sql`` as column ``name``, computed once per row.

    The column comes out of a one-row generator, which keeps the optimizer
    from inlining the expression into later filters.
    """
    return df.selectExpr("*", f"inline(array(named_struct('{name}', {sql})))")


def _with_plain_parse(df: DataFrame, value: str, ddl: str, read: str, rest: str, complete: str = "true") -> DataFrame:
    """Add ``read``, a typed parse of ``value``, and ``rest``, the value where the strict checks must decide.

    ``rest`` is null where encoding ``read`` gives the value back byte for byte
    and ``complete`` holds.
    """
    text = f"cast(`{value}` as string)"
    parsed = materialize(df, read, f"from_json({text}, '{ddl}', {_PARSE_OPTIONS})")
    same = f"to_json({read}, map('ignoreNullFields', 'false')) = {text} AND {complete}"
    return materialize(parsed, rest, f"CASE WHEN {same} THEN NULL ELSE `{value}` END")


# ---------------------------------------------------------------- records
_FILE_TEXT_SCHEMA = ", ".join(f"{f} string" for f in FILE_FIELDS) + ", _corrupt string"


def _text_state(t: str) -> str:
    """'none' for null or the text null, 'bad' for invalid UTF-8, else 'parse'."""
    return (
        f"CASE WHEN {t} IS NULL THEN 'none' WHEN NOT is_valid_utf8({t}) THEN 'bad' "
        f"WHEN btrim({t}, {_JSON_WS}) = 'null' THEN 'none' ELSE 'parse' END"
    )


def _parse_text(t: str, schema: str) -> str:
    """``struct<state, lead, p, keys>``: the one parse of a value."""
    return (
        f"named_struct('state', {_text_state(t)}, "
        f"'lead', startswith(btrim({t}, {_JSON_WS}), '{{'), "
        f"'p', from_json({t}, '{schema}', {_PARSE_OPTIONS}), "
        f"'keys', json_object_keys({t}))"
    )


def _record_decision(t: str, s1: str, whole_text: bool = True) -> tuple[str, str]:
    """(ok, record) expressions of a file record parsed as text fields.

    A text parse turns an object or array into its JSON text and a quoted
    number into the same text as a bare one.  The JSON type is looked up in a
    second, variant parse only where that matters: a text field starting with
    ``{`` or ``[``, or a size that is not a plain integer.  That parse sits
    inside the ``CASE`` branches, so clean records never run it.
    """
    typed = f"from_json({t}, '{_FILE_VARIANT_SCHEMA}', {_PARSE_OPTIONS})"
    checks = [
        f"{s1}.lead",
        f"{s1}.keys IS NOT NULL",
        f"size(array_except({s1}.keys, {_names(FILE_FIELDS)})) = 0",
    ]
    if whole_text:
        checks.append(f"{s1}.p._corrupt IS NULL")
    values = []
    for name in FILE_FIELDS:
        v = f"{s1}.p.{name}"
        vtype = f"schema_of_variant({typed}.{name})"
        if name == "size":
            value = (
                f"CASE WHEN {v} IS NULL THEN CAST(NULL AS bigint) "
                f"WHEN {v} RLIKE {_PLAIN_INTEGER} THEN try_cast({v} AS bigint) "
                f"ELSE CASE WHEN startswith({vtype}, 'DECIMAL') "
                f"THEN try_cast(try_cast({v} AS decimal(38,18)) AS bigint) "
                f"WHEN {vtype} IN ('DOUBLE', 'FLOAT') THEN try_cast(try_cast({v} AS double) AS bigint) END END"
            )
            checks.append(f"({v} IS NULL OR ({value}) IS NOT NULL)")
        else:
            container = (
                f"((startswith({v}, '{{') OR startswith({v}, '[')) "
                f"AND coalesce({vtype} != 'STRING', true))"
            )
            checks.append(f"({v} IS NULL OR NOT {container})")
            value = v
        values.append(f"'{name}', {value}")
    ok = "coalesce(" + " AND ".join(checks) + ", false)"
    return ok, f"named_struct({', '.join(values)})"


def _outcome(state: str, decided: str, rejected: str) -> str:
    return f"CASE WHEN {state} = 'none' THEN NULL WHEN {state} = 'bad' THEN {rejected} ELSE {decided} END"


def with_decoded_file(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add column ``out`` = ``struct<ok, record>`` decoding binary column ``value``.

    ``out`` is null when the value is null or the JSON text ``null`` (there
    is no record); ``ok`` is false when a strict decoder rejects the value.
    """
    read, rest = f"_{out}_read", f"_{out}_rest"
    checked = _with_checked_file(_with_plain_parse(df, value, FILE_DDL, read, rest), rest, out)
    plain = f"named_struct('ok', true, 'record', {read})"
    return checked.withColumn(out, F.expr(f"CASE WHEN `{value}` IS NOT NULL AND {rest} IS NULL THEN {plain} ELSE `{out}` END")).drop(read, rest)


def _with_checked_file(df: DataFrame, value: str, out: str) -> DataFrame:
    """:func:`with_decoded_file` by the strict checks alone."""
    s1, s2 = f"_{out}_parse", f"_{out}_ok"
    text = f"cast(`{value}` as string)"
    staged = materialize(df, s1, _parse_text(text, _FILE_TEXT_SCHEMA))
    ok, record = _record_decision(text, s1)
    staged = staged.withColumn(s2, F.expr(ok))
    decided = f"named_struct('ok', {s2}, 'record', CASE WHEN {s2} THEN {record} END)"
    rejected = f"named_struct('ok', false, 'record', CAST(NULL AS {FILE_DDL}))"
    result = _outcome(f"{s1}.state", decided, rejected)
    return staged.withColumn(out, F.expr(result)).drop(s1, s2)


def encode_file(record: Column) -> Column:
    """Compact JSON of a file record, fields in declared order, nulls written."""
    return F.to_json(record.cast(FILE_DDL), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- events
_FILE_TEXT_STRUCT = "struct<" + ", ".join(f"{f}: string" for f in FILE_FIELDS) + ">"
_EVENT_TEXT_SCHEMA = "name string, eventType string, filelist struct<size: string>, _corrupt string"
_FILELIST_TEXT_SCHEMA = f"file array<{_FILE_TEXT_STRUCT}>, _corrupt string"


def _text_field_ok(t: str, schema: str, v: str, name: str) -> str:
    """A text field is absent, or not an object or array (checked lazily, as for records)."""
    vtype = f"schema_of_variant(from_json({t}, '{schema}', {_PARSE_OPTIONS}).{name})"
    return f"({v} IS NULL OR NOT ((startswith({v}, '{{') OR startswith({v}, '[')) AND coalesce({vtype} != 'STRING', true)))"


def with_decoded_event(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add column ``out`` = ``struct<ok, event, list_present>`` decoding ``value``.

    ``event`` is ``struct<name, eventType, filelist: struct<size, file>>`` with
    defaults filled: a missing or null ``filelist`` gives a null size and an
    empty list, a missing or null ``file`` an empty list; ``size`` is kept as
    given.  ``list_present`` is true when both ``filelist`` and ``file`` were
    present and not null.  ``out`` is null for a null value or the text
    ``null``.
    """
    read, rest = f"_{out}_read", f"_{out}_rest"
    listed = f"{read}.filelist.file IS NOT NULL"
    checked = _with_checked_event(_with_plain_parse(df, value, EVENT_DDL, read, rest, listed), rest, out)
    plain = f"named_struct('ok', true, 'event', {read}, 'list_present', true)"
    return checked.withColumn(out, F.expr(f"CASE WHEN `{value}` IS NOT NULL AND {rest} IS NULL THEN {plain} ELSE `{out}` END")).drop(read, rest)


def _with_checked_event(df: DataFrame, value: str, out: str) -> DataFrame:
    """:func:`with_decoded_event` by the strict checks alone.

    Typed text parses enforce the shape (``filelist`` an object, ``file`` an
    array of objects); ``json_object_keys`` on the raw text of the event, of
    its file list and of each file checks the names; each file is then
    decided by the record rules.
    """
    s1, s2, s3, s4 = (f"_{out}_{n}" for n in ("parse", "list", "files", "ok"))
    t = f"cast(`{value}` as string)"
    staged = materialize(
        df,
        s1,
        f"named_struct('state', {_text_state(t)}, "
        f"'lead', startswith(btrim({t}, {_JSON_WS}), '{{'), "
        f"'p', from_json({t}, '{_EVENT_TEXT_SCHEMA}', {_PARSE_OPTIONS}), "
        f"'keys', json_object_keys({t}), "
        # Of a repeated name the last value counts, as in the parse above.
        f"'fl', from_json({t}, 'filelist string', {_PARSE_OPTIONS}).filelist)",
    )
    staged = materialize(
        staged,
        s2,
        f"named_struct('keys', json_object_keys({s1}.fl), "
        f"'parsed', from_json({s1}.fl, '{_FILELIST_TEXT_SCHEMA}', {_PARSE_OPTIONS}), "
        f"'texts', from_json({s1}.fl, 'file array<string>').file)",
    )
    element = (
        f"transform({s2}.texts, (e, i) -> named_struct('t', e, "
        f"'lead', startswith(btrim(e, {_JSON_WS}), '{{'), "
        f"'p', try_element_at({s2}.parsed.file, i + 1), "
        f"'keys', json_object_keys(e)))"
    )
    staged = materialize(staged, s3, element)
    ok_e, record_e = _record_decision("x.t", "x", whole_text=False)
    decided = (
        f"transform({s3}, x -> named_struct('ok', x.t IS NULL OR {ok_e}, "
        f"'record', CASE WHEN x.t IS NULL THEN CAST(NULL AS {FILE_DDL}) ELSE {record_e} END))"
    )
    staged = materialize(staged, s4, decided)

    size_text = f"{s1}.p.filelist.size"
    size_type = (
        f"schema_of_variant(variant_get(from_json({t}, 'filelist variant', {_PARSE_OPTIONS}).filelist, '$.size'))"
    )
    list_size = (
        f"CASE WHEN {size_text} IS NULL THEN CAST(NULL AS int) "
        f"WHEN {size_text} RLIKE {_PLAIN_INTEGER} THEN try_cast({size_text} AS int) "
        f"ELSE CASE WHEN startswith({size_type}, 'DECIMAL') "
        f"THEN try_cast(try_cast({size_text} AS decimal(38,18)) AS int) "
        f"WHEN {size_type} IN ('DOUBLE', 'FLOAT') THEN try_cast(try_cast({size_text} AS double) AS int) END END"
    )
    fl_absent = f"({s1}.p.filelist IS NULL)"
    file_absent = f"({s2}.parsed.file IS NULL)"
    names_schema = "name variant, eventType variant"
    checks = [
        f"{s1}.lead",
        f"{s1}.p._corrupt IS NULL",
        f"{s1}.keys IS NOT NULL",
        f"size(array_except({s1}.keys, {_names(_EVENT_FIELDS)})) = 0",
        _text_field_ok(t, names_schema, f"{s1}.p.name", "name"),
        _text_field_ok(t, names_schema, f"{s1}.p.eventType", "eventType"),
        f"({fl_absent} OR ({s1}.fl IS NOT NULL AND {s2}.keys IS NOT NULL "
        f"AND size(array_except({s2}.keys, {_names(_FILELIST_FIELDS)})) = 0 "
        f"AND {s2}.parsed._corrupt IS NULL "
        f"AND ({size_text} IS NULL OR ({list_size}) IS NOT NULL) "
        f"AND ({file_absent} OR forall({s4}, d -> d.ok))))",
    ]
    ok = "coalesce(" + " AND ".join(checks) + ", false)"
    no_list = f"({fl_absent} OR {file_absent})"
    files = f"transform({s4}, d -> d.record)"
    event = (
        f"named_struct('name', {s1}.p.name, 'eventType', {s1}.p.eventType, "
        f"'filelist', named_struct("
        f"'size', CASE WHEN {fl_absent} THEN CAST(NULL AS int) ELSE {list_size} END, "
        f"'file', CASE WHEN {no_list} THEN CAST(array() AS array<{FILE_DDL}>) ELSE {files} END))"
    )
    staged = staged.withColumn(f"_{out}_okall", F.expr(ok))
    okc = f"_{out}_okall"
    decided_event = (
        f"named_struct('ok', {okc}, 'event', CASE WHEN {okc} THEN {event} END, "
        f"'list_present', CASE WHEN {okc} THEN NOT {no_list} END)"
    )
    rejected = f"named_struct('ok', false, 'event', CAST(NULL AS {EVENT_DDL}), 'list_present', CAST(NULL AS boolean))"
    result = _outcome(f"{s1}.state", decided_event, rejected)
    return staged.withColumn(out, F.expr(result)).drop(s1, s2, s3, s4, okc)


def encode_event(event: Column) -> Column:
    """Compact JSON of an event: ``{name, eventType, filelist: {size, file}}``.

    Nulls are written and an empty list is ``[]``; the same text is the
    output-log value and the HTTP body.
    """
    return F.to_json(event.cast(EVENT_DDL), {"ignoreNullFields": "false"})
