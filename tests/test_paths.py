"""Path and key expressions on small rows built here, including odd ones."""

from featureflow.functions import paths

ROOT = "s3a://bucket/corpus"


def one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_label_and_name(spark):
    values = [f"{ROOT}/Training/Apple Red/a.jpg", "no_slash.jpg", "/top.jpg", f"{ROOT}/Test/x/", None]
    assert one(spark, paths.label_from_path("v"), values) == ["Apple Red", None, "", "x", None]
    assert one(spark, paths.file_name("v"), values) == ["a.jpg", "no_slash.jpg", "top.jpg", "", None]


def test_split_and_relative(spark):
    values = [f"{ROOT}/Training/A/a.jpg", f"{ROOT}/Test/B/b.jpg", "s3a://other/Training/A/a.jpg", f"{ROOT}x/T/a"]
    assert one(spark, paths.split_from_path("v", ROOT), values) == ["Training", "Test", None, None]
    assert one(spark, paths.depth_below("v", ROOT), values)[:2] == [3, 3]


def test_normalise_label_and_object_key(spark):
    assert one(spark, paths.normalise_label("v"), ["Apple Red 1", "  two  ", "none"]) == [
        "Apple_Red_1", "__two__", "none"]
    values = [f"{ROOT}/Training/Apple Red/img 1.jpg", "elsewhere/a.jpg"]
    assert one(spark, paths.object_key("v", ROOT), values) == ["Images/Training/Apple_Red/img_1.jpg", None]


def test_file_extension(spark):
    values = ["a.JPG", "archive.tar.gz", ".hidden", "noext", "trailing.", None]
    assert one(spark, paths.file_extension("v"), values) == ["jpg", "gz", "", "", "", None]


def test_hidden_names(spark):
    assert one(spark, paths.is_hidden_name("v"), ["_SUCCESS", ".DS_Store", "a.jpg", "a_b.jpg"]) == [
        True, True, False, False]


def test_decode_url_key(spark):
    values = ["Images/Apple+Red/a.jpg", "Images/Caf%C3%A9/b.jpg", "Images/a%2Bb.jpg", "plain"]
    assert one(spark, paths.decode_url_key("v"), values) == [
        "Images/Apple Red/a.jpg", "Images/Café/b.jpg", "Images/a+b.jpg", "plain"]


def test_top_level_prefix_and_hex_order(spark):
    assert one(spark, paths.top_level_prefix("v"), ["Images/a/b", "loose", "/lead"]) == ["Images", "loose", ""]
    numbers = ["ff", "100", "0a", "A", "0", "F" * 40, "1" + "0" * 40]
    keys = one(spark, paths.hex_order_key("v"), numbers)
    ranked = [int(n, 16) for _, n in sorted(zip(keys, numbers))]
    assert ranked == sorted(ranked) and keys[2] == keys[3]
