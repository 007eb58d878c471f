"""The ad log's fixed, positional schema and the column groups the jobs use.

The raw log is a comma-separated line whose first 85 fields map, in order, to
the columns below. Ingest types them by position; every other job reads the
stored Parquet and relies on these names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log columns in field order, with their types.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"), ("isbid", "int"),
    ("bidprice", "double"), ("winprice", "double"), ("iswin", "int"), ("cur", "string"),
    ("rate", "double"), ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"), ("ah", "int"),
    ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_FIELDS]
AD_LOG_WIDTH = len(AD_LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)

INT_COLUMNS = [name for name, kind in AD_LOG_FIELDS if kind == "int"]
DOUBLE_COLUMNS = [name for name, kind in AD_LOG_FIELDS if kind == "double"]

# The 15 device-id columns: raw, MD5 and SHA-1 forms of five identifiers.
DEVICE_ID_COLUMNS = [
    "imei", "mac", "idfa", "openudid", "androidid",
    "imeimd5", "macmd5", "idfamd5", "openudidmd5", "androididmd5",
    "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1",
]

# Primary-id priority and prefixes: the first non-blank column in this order
# becomes a user's key (prefix + value).
PRIMARY_ID_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"),
    ("androidid", "AOD"), ("imeimd5", "MD5IM"), ("macmd5", "MD5MC"),
    ("openudidmd5", "MD5OD"), ("androididmd5", "MD5AOD"), ("idfamd5", "MD5ID"),
    ("imeisha1", "SHIM"), ("macsha1", "SHMC"), ("idfasha1", "SHID"),
    ("openudidsha1", "SHOD"), ("androididsha1", "SHAOD"),
]

# Identity-graph order and prefixes: every non-blank column in this order is
# listed as prefix + value.
ALL_IDS_ORDER: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "MC:"), ("idfa", "ID:"), ("openudid", "OD:"),
    ("androidid", "AOD:"), ("imeimd5", "IMM:"), ("macmd5", "MCM:"),
    ("idfamd5", "IDM:"), ("openudidmd5", "ODM:"), ("androididmd5", "AODM:"),
    ("imeisha1", "IMS:"), ("macsha1", "MCS:"), ("idfasha1", "IDS:"),
    ("openudidsha1", "ODS:"), ("androididsha1", "AODS:"),
]
