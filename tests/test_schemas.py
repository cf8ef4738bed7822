from eventide import schemas


def test_decoded_column_orders():
    assert schemas.VIEW_SCHEMA.fieldNames() == ["key", "time", "category", "watchTime", "liked"]
    assert schemas.METER_SCHEMA.fieldNames() == ["key", "time", "usage", "userId", "location"]
    assert schemas.OBSERVATION_SCHEMA.fieldNames() == [
        "key", "name", "region", "country", "lat", "lon", "tz_id", "localtime_epoch", "localtime",
        "temp_c", "temp_f", "is_day", "wind_mph", "wind_kph", "wind_degree", "wind_dir", "pressure_mb",
        "pressure_in", "precip_in", "precip_mm", "humidity", "cloud", "feelslike_c", "feelslike_f",
    ]
    assert schemas.PAIR_COLUMNS[:6] == ["meter_key", "time", "usage", "userId", "location", "city_key"]
    assert schemas.PAIR_COLUMNS[6:] == schemas.OBSERVATION_SCHEMA.fieldNames()[1:]


def test_flat_weather_keeps_document_order():
    cols = schemas.FLAT_WEATHER_COLUMNS
    assert len(cols) == 34
    assert cols[9:17] == ["last_updated_epoch", "last_updated", "temp_c", "temp_f", "is_day",
                          "condition_text", "condition_icon", "condition_code"]
    assert cols[-5:] == ["vis_km", "vis_miles", "uv", "gust_mph", "gust_kph"]


def test_record_schema_matches_the_topic_reader():
    assert schemas.RECORD_SCHEMA.simpleString() == (
        "struct<key:binary,value:binary,topic:string,partition:int,offset:bigint,"
        "timestamp:timestamp,timestampType:int>"
    )
