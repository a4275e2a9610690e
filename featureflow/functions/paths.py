"""Path and key expressions. All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment(path: ColumnOrName, index: int) -> Column:
    """The ``index``-th '/' segment (1-based, negative from the end); null when absent."""
    return F.try_element_at(F.split(_col(path), "/", -1), F.lit(index))


def label_from_path(path: ColumnOrName) -> Column:
    """The class label: the name of the folder that directly holds the file."""
    return segment(path, -2)


def file_name(path: ColumnOrName) -> Column:
    """The last '/' segment: the file's own name, extensions included."""
    return segment(path, -1)


def is_hidden_name(name: ColumnOrName) -> Column:
    """Names starting with '_' or '.' are hidden from scans."""
    n = _col(name)
    return n.startswith("_") | n.startswith(".")


def relative_path(path: ColumnOrName, root: str) -> Column:
    """The part of ``path`` after ``root/``; null when the path is not below root."""
    prefix = root.rstrip("/") + "/"
    p = _col(path)
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30))


def split_from_path(path: ColumnOrName, root: str) -> Column:
    """The first folder below ``root``, e.g. the Training or Test split."""
    return F.substring_index(relative_path(path, root), "/", 1)


def depth_below(path: ColumnOrName, root: str) -> Column:
    """How many '/' segments the path has below ``root`` (3 for split/label/name)."""
    return F.size(F.split(relative_path(path, root), "/", -1))


def normalise_label(label: ColumnOrName) -> Column:
    """Make a class name safe for object keys: every space becomes '_', one for one."""
    return F.translate(_col(label), " ", "_")


def object_key(path: ColumnOrName, root: str, prefix: str = "Images/") -> Column:
    """Bucket key of a file: ``prefix`` + its path below ``root`` with spaces as '_'."""
    return F.concat(F.lit(prefix), normalise_label(relative_path(path, root)))


def file_extension(name: ColumnOrName) -> Column:
    """Lower-cased text after the name's last '.'; '' if none or if the only '.' leads.

    A null name has a null extension.
    """
    n = _col(name)
    last = F.substring_index(n, ".", -1)
    has_ext = F.locate(".", n, 2) > 0
    return F.when(has_ext, F.lower(last)).when(n.isNotNull(), F.lit(""))


def decode_url_key(key: ColumnOrName) -> Column:
    """Decode a URL-encoded object key: '+' is a space, then %XX escapes are UTF-8 bytes.

    ``url_decode`` turns '+' into a space and decodes escapes as UTF-8 in one pass, so
    an encoded '%2B' stays a literal '+'.
    """
    return F.url_decode(_col(key))


def top_level_prefix(key: ColumnOrName) -> Column:
    """The key up to its first '/'; a key without '/' is its own prefix."""
    return F.substring_index(_col(key), "/", 1)


def hex_order_key(hex_text: ColumnOrName) -> Column:
    """A string that sorts like the hexadecimal number it spells, of any length.

    The number of digits comes first, without leading zeros: a longer number is greater.
    """
    digits = F.regexp_replace(F.upper(_col(hex_text)), "^0+", "")
    return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)
