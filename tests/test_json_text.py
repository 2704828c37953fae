"""Which texts count as JSON objects, and which value of a repeated key counts. The records are made up."""

import base64

from pyspark.sql import functions as F

from chatlens.functions.json_text import is_json_object
from chatlens.functions.keys import raid_viewers
from chatlens.operators.records import decode_stream_records, route
from chatlens.sources.landing import event_info_text, parse_chat

OBJECTS = ["{}", '{"a":1}', '{"a":1,"a":2}', ' {"a":{"b":[1,null]}} \n', '{"":"x"}']
OTHERS = [None, "", " ", "[1]", '[{"a":1}]', "1", "null", '{"a":1', '{"a":1} x', '{"a":1}]', '{"a":1},{}', "{'a':1}", '{"a":NaN}', '{"a":1,}']


def test_objects_only(spark):
    table = spark.createDataFrame([(t,) for t in OBJECTS + OTHERS], "t string")
    assert [r[0] for r in table.select(is_json_object(F.col("t"))).collect()] == [True] * len(OBJECTS) + [False] * len(OTHERS)


def test_last_value_of_a_repeated_key_counts(spark):
    line = '{"ts":1,"ts":7.5,"channel":"old","channel":"new","event_info":{"viewerCount":1},"event_info":{"viewerCount":3,"viewerCount":"42"}}'
    lines = spark.createDataFrame([("landing/chat_1.jsonl", 1, line)], "path string, line_no long, line string")
    chat = parse_chat(lines).first()
    assert (chat["ts"], chat["channel"]) == (7.5, "new")
    payload = event_info_text(lines)
    assert payload.select(raid_viewers(F.col("event_info"))).first()[0] == 42
    record = spark.createDataFrame([("s", "1", None, base64.b64encode(line.encode()).decode())],
                                   "shard_id string, seq_no string, arrival_ts timestamp, data string")
    routed = route(decode_stream_records(record)).first()
    assert (routed["channel"], routed["window_ts"], routed["kind"]) == ("new", 7, "chat")
