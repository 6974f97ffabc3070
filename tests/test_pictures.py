"""Picture files made up for the test: sizes from their structure, and a real folder of them."""

import struct
from tessera.plans.images import load_photo_folder
from tests.test_pixels import png


def bmp(width, height, bgr):
    row = bytes(bgr) * width
    pixels = (row + b"\0" * (-len(row) % 4)) * height
    return (b"BM" + struct.pack("<IHHI", 54 + len(pixels), 0, 0, 54)
            + struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(pixels), 0, 0, 0, 0) + pixels)


GIF = (b"GIF89a" + struct.pack("<HHBBB", 2, 3, 0x80, 0, 0) + bytes(6) + b"\x21\xf9\x04\x00\x00\x00\x00\x00"
       + b"\x2c" + struct.pack("<HHHHB", 0, 0, 2, 3, 0) + b"\x02\x02\x84\x51\x00\x3b")
JPEG = (b"\xff\xd8\xff\xe0\x00\x04ab\xff\xc0\x00\x0b\x08" + struct.pack(">HHB", 5, 7, 1) + b"\x01\x11\x00"
        + b"\xff\xda\x00\x08\x01\x01\x00\x00\x3f\x00\x12\x34\xff\xd9")


def test_folder_of_photos(spark, tmp_path):
    files = {"train/B b/1+2 x.bmp": bmp(3, 2, [10, 20, 30]), "train/A/wrong name.jpg": png(1, 1, 2, [[1, 2, 3]]),
             "train/A/grey.png": png(2, 2, 0, [[9, 9], [9, 9]]), "train/A/empty.png": b"",
             "test/C/cut.bmp": bmp(3, 2, [1, 2, 3])[:-4], "test/A/_hidden.png": png(1, 1, 2, [[1, 2, 3]])}
    for name, data in files.items():
        path = tmp_path / "cars" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    got = {r.path: (r.label, r.decodable, r.height, r.width, r.pixels)
           for r in load_photo_folder(spark, str(tmp_path / "cars"), size=2).collect()}
    assert got == {
        "cars/train/B b/1+2 x.bmp": (1, True, 2, 3, [30.0, 20.0, 10.0] * 4),
        "cars/train/A/wrong name.jpg": (0, True, 1, 1, [1.0, 2.0, 3.0] * 4),
        "cars/train/A/grey.png": (0, True, 2, 2, [9.0] * 12),
        "cars/train/A/empty.png": (0, False, None, None, None),
        "cars/test/C/cut.bmp": (None, False, None, None, None)}


def test_resized_photos_take_part_in_no_join(spark, tmp_path):
    """Spark would take them for small and send them all to the driver."""
    path = tmp_path / "cars" / "train" / "A" / "a.bmp"
    path.parent.mkdir(parents=True)
    path.write_bytes(bmp(3, 2, [10, 20, 30]))
    plan = load_photo_folder(spark, str(tmp_path / "cars"), size=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan[:plan.index("ArrowEvalPython")]
