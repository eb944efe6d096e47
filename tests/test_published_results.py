"""Report layers against published results: week-over-week windows, segment
rates, tier and spend-tenth shares, and stage drop-offs.

The published results come from the full two-month shop data (about 110
million events). Their weekly base columns (users, viewers, carters,
purchasers, purchases, revenue) are loaded as a table and only the window
layer runs, so the rounding of rates, the order of rounding and the
previous/next week logic are checked digit for digit.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from stagewise.operators import trends

# Published weekly results: the core report (whose first seven columns are
# the weekly base), running revenue, cart abandonment, rolling means and
# the weekly drop-off trend.
CORE = """\
event_week,unique_users,viewers,carters,purchasers,total_purchases,total_revenue,avg_purchase_price,prev_week_purchasers,purchaser_change,purchaser_wow_pct,prev_week_revenue,revenue_change,revenue_wow_pct,next_week_purchasers,next_week_revenue
2019-09-30,795945,795895,62849,72421,117227,25713008.65,219.34,,,,,,,94099,31456178.47
2019-10-07,992294,992250,55892,94099,154309,31456178.47,203.85,72421,21678,29.93,25713008.65,5743169.82,22.34,100569,37611673.86
2019-10-14,1033586,1033517,115904,100569,171276,37611673.86,219.60,94099,6470,6.88,31456178.47,6155495.39,19.57,93742,33356464.17
2019-10-21,1030398,1030295,102568,93742,153518,33356464.17,217.28,100569,-6827,-6.79,37611673.86,-4255209.69,-11.31,83551,28652601.74
2019-10-28,999888,999813,53134,83551,133992,28652601.74,213.84,93742,-10191,-10.87,33356464.17,-4703862.43,-14.10,97514,31271452.32
2019-11-04,1258186,1258114,122891,97514,156155,31271452.32,200.26,83551,13963,16.71,28652601.74,2618850.58,9.14,184882,67841093.96
2019-11-11,1467279,1466601,445571,184882,309873,67841093.96,218.93,97514,87368,89.60,31271452.32,36569641.64,116.94,92339,30729809.99
2019-11-18,1277774,1277685,182717,92339,157103,30729809.99,195.60,184882,-92543,-50.06,67841093.96,-37111283.97,-54.70,85929,28444883.89
2019-11-25,1068479,1068362,166529,85929,142479,28444883.89,199.64,92339,-6410,-6.94,30729809.99,-2284926.10,-7.44,,
"""

CUMULATIVE = """\
event_week,weekly_revenue,cumulative_revenue,pct_of_total_revenue
2019-09-30,25713008.65,25713008.65,8.16
2019-10-07,31456178.47,57169187.12,9.98
2019-10-14,37611673.86,94780860.98,11.94
2019-10-21,33356464.17,128137325.15,10.59
2019-10-28,28652601.74,156789926.89,9.09
2019-11-04,31271452.32,188061379.21,9.93
2019-11-11,67841093.96,255902473.17,21.53
2019-11-18,30729809.99,286632283.16,9.75
2019-11-25,28444883.89,315077167.05,9.03
"""

ABANDONMENT = """\
event_week,carters,purchasers,abandoned_users,abandon_rate_pct,prev_week_abandon_pct,abandon_rate_change
2019-09-30,62849,72421,-9572,-15.23,,
2019-10-07,55892,94099,-38207,-68.36,-15.23,-53.13
2019-10-14,115904,100569,15335,13.23,-68.36,81.59
2019-10-21,102568,93742,8826,8.61,13.23,-4.62
2019-10-28,53134,83551,-30417,-57.25,8.61,-65.86
2019-11-04,122891,97514,25377,20.65,-57.25,77.90
2019-11-11,445571,184882,260689,58.51,20.65,37.86
2019-11-18,182717,92339,90378,49.46,58.51,-9.05
2019-11-25,166529,85929,80600,48.40,49.46,-1.06
"""

ROLLING = """\
event_week,total_purchases,total_revenue,rolling_3w_purchases,rolling_3w_revenue,rolling_3w_conv_pct
2019-09-30,117227,25713008.65,117227,25713008.65,115.23
2019-10-07,154309,31456178.47,135768,28584593.56,141.80
2019-10-14,171276,37611673.86,147604,31593620.33,123.45
2019-10-21,153518,33356464.17,159701,34141438.83,115.51
2019-10-28,133992,28652601.74,152929,33206913.26,111.80
2019-11-04,156155,31271452.32,147888,31093506.08,109.33
2019-11-11,309873,67841093.96,200007,42588382.67,92.70
2019-11-18,157103,30729809.99,207710,43280785.42,57.13
2019-11-25,142479,28444883.89,203152,42338595.95,47.88
"""

DROPOFF = """\
event_week,viewers,carters,purchasers,view_to_cart_pct,cart_to_purchase_pct,total_dropoff,prev_week_conv_pct,wow_conv_change
2019-09-30,795895,62849,72421,7.90,115.23,723474,,
2019-10-07,992250,55892,94099,5.63,168.36,898151,115.23,53.13
2019-10-14,1033517,115904,100569,11.21,86.77,932948,168.36,-81.59
2019-10-21,1030295,102568,93742,9.96,91.39,936553,86.77,4.62
2019-10-28,999813,53134,83551,5.31,157.25,916262,91.39,65.86
2019-11-04,1258114,122891,97514,9.77,79.35,1160600,157.25,-77.90
2019-11-11,1466601,445571,184882,30.38,41.49,1281719,79.35,-37.86
2019-11-18,1277685,182717,92339,14.30,50.54,1185346,41.49,9.05
2019-11-25,1068362,166529,85929,15.59,51.60,982433,50.54,1.06
"""

BASE_SCHEMA = T.StructType(
    [
        T.StructField("event_week", T.DateType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("viewers", T.LongType()),
        T.StructField("carters", T.LongType()),
        T.StructField("purchasers", T.LongType()),
        T.StructField("total_purchases", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
    ]
)


def _rows(text: str) -> tuple[list[str], list[list[str]]]:
    lines = text.strip().splitlines()
    return lines[0].split(","), [line.split(",") for line in lines[1:]]


def _text(value) -> str:
    if value is None:
        return ""
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


@pytest.fixture(scope="module")
def base(spark):
    _, rows = _rows(CORE)
    data = [
        (dt.date.fromisoformat(r[0]), *(int(v) for v in r[1:6]), Decimal(r[6])) for r in rows
    ]
    return spark.createDataFrame(data, BASE_SCHEMA)


@pytest.mark.parametrize(
    "layer, published",
    [
        (trends.core_changes, CORE),
        (trends.running_revenue, CUMULATIVE),
        (trends.abandonment_changes, ABANDONMENT),
        (trends.rolling_means, ROLLING),
        (trends.conversion_changes, DROPOFF),
    ],
)
def test_window_layer_matches_published_weeks(base, layer, published):
    header, want = _rows(published)
    out = layer(base)
    assert out.columns == header
    got = [[_text(v) for v in row] for row in out.collect()]
    assert got == want


# Published top-15 segment reports (category and brand); their counts and
# revenue are the input of the rates layer.
CATEGORY_PERFORMANCE = """\
category_code,viewers,carters,purchasers,total_purchases,view_to_cart_pct,cart_to_purchase_pct,overall_conversion_pct,total_revenue,avg_purchase_price,revenue_per_viewer
electronics.smartphone,2095954,421523,272212,575811,20.11,64.58,12.99,168253935.55,292.20,80.28
electronics.video.tv,369363,54200,31051,49239,14.67,57.29,8.41,17636907.56,358.19,47.75
computers.notebook,237855,25019,17064,27419,10.52,68.20,7.17,11334477.06,413.38,47.65
electronics.clocks,424440,37458,24340,40664,8.83,64.98,5.73,10729869.94,263.87,25.28
appliances.kitchen.washer,265374,35122,22948,35715,13.23,65.34,8.65,10246161.80,286.89,38.61
electronics.audio.headphone,474771,69975,42128,71334,14.74,60.20,8.87,9207408.76,129.07,19.39
appliances.kitchen.refrigerators,250773,26010,16264,23180,10.37,62.53,6.49,7334167.98,316.40,29.25
appliances.environment.vacuum,270512,36158,22931,30435,13.37,63.42,8.48,4363858.69,143.38,16.13
electronics.tablet,119102,12368,7316,10933,10.38,59.15,6.14,2228116.57,203.80,18.71
computers.desktop,140032,6719,4162,6044,4.80,61.94,2.97,1495332.45,247.41,10.68
apparel.shoes,354912,16438,9188,14395,4.63,55.89,2.59,1263447.26,87.77,3.56
furniture.living_room.sofa,92731,2825,1704,2340,3.05,60.32,1.84,1117719.95,477.66,12.05
furniture.living_room.cabinet,128518,4411,3139,4503,3.43,71.16,2.44,1076557.40,239.08,8.38
computers.peripherals.printer,50958,5846,3646,5174,11.47,62.37,7.15,1012321.37,195.66,19.87
auto.accessories.player,139800,6349,5881,8419,4.54,92.63,4.21,991548.27,117.78,7.09
"""

BRAND_PERFORMANCE = """\
brand,viewers,carters,purchasers,total_purchases,view_to_cart_pct,cart_to_purchase_pct,overall_conversion_pct,total_revenue,avg_purchase_price,revenue_per_viewer
samsung,1773917,296978,187619,359866,16.74,63.18,10.58,87674731.65,243.63,49.42
apple,951305,134998,84331,173073,14.19,62.47,8.86,79488018.00,459.27,83.56
xiaomi,942291,128563,75235,124666,13.64,58.52,7.98,20175532.41,161.84,21.41
huawei,454077,46516,29709,46440,10.24,63.87,6.54,8947402.26,192.67,19.70
lg,312444,26705,14339,20742,8.55,53.69,4.59,7498882.72,361.53,24.00
lucente,340489,18065,15294,26023,5.31,84.66,4.49,6551257.87,251.75,19.24
oppo,260874,26336,16483,25822,10.10,62.59,6.32,5770177.68,223.46,22.12
acer,178465,12407,7759,11613,6.95,62.54,4.35,5265753.49,453.44,29.51
sony,257270,19090,10571,16207,7.42,55.37,4.11,5173684.46,319.23,20.11
lenovo,153253,10017,7115,9958,6.54,71.03,4.64,3250048.47,326.38,21.21
bosch,305968,17993,10244,13495,5.88,56.93,3.35,2831158.46,209.79,9.25
indesit,152489,11585,7428,10211,7.60,64.12,4.87,2557000.28,250.42,16.77
artel,214678,17713,11120,15073,8.25,62.78,5.18,2348300.08,155.80,10.94
asus,107946,5681,3092,4321,5.26,54.43,2.86,1967151.05,455.25,18.22
hp,150258,7820,5354,7152,5.20,68.47,3.56,1957047.01,273.64,13.02
"""


@pytest.mark.parametrize(
    "dim, published", [("category_code", CATEGORY_PERFORMANCE), ("brand", BRAND_PERFORMANCE)]
)
def test_segment_rates_match_published_segments(spark, dim, published):
    from stagewise.operators import segments

    header, want = _rows(published)
    schema = T.StructType(
        [T.StructField(dim, T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ["viewers", "carters", "purchasers", "total_purchases"]]
        + [T.StructField("total_revenue", T.DecimalType(18, 2))]
    )
    counts = spark.createDataFrame(
        [(r[0], *(int(v) for v in r[1:5]), Decimal(r[8])) for r in want], schema
    )
    out = segments.performance_from_counts(counts, dim)
    assert out.columns == header
    assert [[_text(v) for v in row] for row in out.collect()] == want


# Published revenue by price tier and by tenth of buyers ranked by spend.
PRICE_TIERS = """\
price_tier,total_purchases,unique_buyers,total_revenue,avg_purchase_price,pct_of_total_revenue,revenue_per_user
Premium (200-798),578847,289911,226281293.23,390.92,44.80,68.66
High-value (798+),163771,79941,190049126.39,1160.46,37.62,122.21
Mid-range (50-200),647166,349542,80632652.35,124.59,15.96,23.68
Budget (0-50),269919,166330,8163221.47,30.24,1.62,3.57
"""

DECILES = """\
decile,users,decile_revenue,pct_of_revenue,cumulative_pct
1,65523,156999741.26,49.83,49.83
2,65523,49138157.58,15.60,65.42
3,65522,32846805.68,10.43,75.85
4,65522,23379322.88,7.42,83.27
5,65522,17246847.25,5.47,88.74
6,65522,12961837.40,4.11,92.86
7,65522,9689051.14,3.08,95.93
8,65522,6977285.26,2.21,98.15
9,65522,3988203.24,1.27,99.41
10,65522,1849915.36,0.59,100.00
"""


def test_tier_shares_match_published_tiers(spark):
    from stagewise.operators import segments

    header, want = _rows(PRICE_TIERS)
    # The published table leaves out the users of a tier; its revenue per user gives them back.
    schema = "price_tier string, total_purchases bigint, unique_buyers bigint, total_revenue decimal(18,2), users bigint"
    rows = [(r[0], int(r[1]), int(r[2]), Decimal(r[3]), round(Decimal(r[3]) / Decimal(r[6]))) for r in want]
    out = segments.tier_shares(spark.createDataFrame(rows, schema))
    assert out.columns == header
    assert [[_text(v) for v in row] for row in out.collect()] == want


def test_decile_shares_match_published_tenths(spark):
    from stagewise.operators import users

    header, want = _rows(DECILES)
    schema = "decile int, users bigint, decile_revenue decimal(18,2)"
    per = spark.createDataFrame([(int(r[0]), int(r[1]), Decimal(r[2])) for r in want], schema)
    out = users.decile_shares(per)
    assert out.columns == header
    assert [[_text(v) for v in row] for row in out.collect()] == want


# Published drop-off by stage; its unit counts are the layer's input.
STAGES = """\
stage,stage_name,users,dropped_at_stage,dropoff_rate_pct,pct_of_total_users
1,Exposure,5076814,496,0.01,100.00
2,View,5076318,4095942,80.69,99.99
3,Cart,980376,454687,46.38,19.31
4,Purchase,655222,384848,58.74,12.91
5,Repeat buy,270374,0,0.00,5.33
"""
