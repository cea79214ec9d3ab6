"""Helpers for building input tables from rows. All test data is synthetic, including the corrupt files and sheets."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gradeflow.sources.tables import SCHEMAS
from tests.encoders import encode_jpeg, encode_png

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BYTE_ORDER_MARK = chr(0xFEFF)
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<array<float>>": pa.list_(pa.list_(pa.float32())),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_photo_row(
    path: str,
    bgr_image: np.ndarray,
    dataset="A",
    id_code=None,
    camera="cam",
    taken_at=START_TIME,
) -> tuple:
    """Build a `photos` row from an image in the stored channel order (BGR)."""
    pixels = bgr_image.astype(np.uint8).tobytes()
    return (
        path,
        dataset,
        id_code or Path(path).stem,
        camera,
        taken_at,
        *bgr_image.shape,
        pixels,
    )


class _DirtyDataGenerator:
    """Generate skewed rows with frequent data quality issues. One hot key accounts for a third of all image IDs."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.numbers = np.random.default_rng(seed)

    def sometimes(self, default, *edge_cases):
        return self.random.choice(edge_cases) if self.random.random() < 0.2 else default

    def image_id(self) -> str:
        return (
            "hot" if self.random.random() < 1 / 3 else f"eye{self.random.randrange(30)}"
        )

    def image(self) -> tuple[str, str]:
        return self.random.choice("AAAABBBC"), self.image_id()

    def written_id(self) -> str | None:
        name = self.image_id()
        padded = (f" {name}", f"{name}\t\r", f"{NO_BREAK_SPACE}{name}{WIDE_SPACE}")
        return self.sometimes(
            name, None, "", "  ", name.upper(), f"{name}.png", "007", "眼", *padded
        )

    def grade(self) -> int | None:
        return self.sometimes(
            self.random.choice([0, 0, 0, 1, 2, 2, 4]), None, -1, 5, 99
        )

    def instant(self) -> datetime:
        return START_TIME + timedelta(
            days=self.random.randrange(3),
            microseconds=self.random.choice([-1, 0, 5 * 10**10]),
        )

    def vector(self, length: int) -> list | None:
        values = self.numbers.normal(size=length).round(1).tolist()
        non_finite = [
            [*values[1:], invalid_value] for invalid_value in NON_FINITE_VALUES
        ]
        extreme = (
            [0.0] * length,
            [-0.0] * length,
            [value * 3000 for value in values],
            [2000.0] * 2 + values[2:],
        )
        return self.sometimes(values, None, [], values[:2], *non_finite, *extreme)

    def loss(self) -> float | None:
        return self.sometimes(
            self.random.choice([0.3, 0.29999, 0.5, 0.7, self.random.random()]),
            *NON_FINITE_VALUES,
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-(10**12), 10**15), count)

    def labels_a(self):
        return [(row_no, self.written_id(), self.grade()) for row_no in self.ids(150)]

    def labels_b(self):
        splits = ["train"] * 5 + ["test"] * 3 + ["spare", "Train"]
        return [
            (row_no, self.random.choice(splits), self.written_id(), self.grade())
            for row_no in self.ids(150)
        ]

    def label_sheets(self):
        def format_field(value) -> str:
            text = "" if value is None else str(value)
            return self.sometimes(
                "{}", '"{}"', '" {}" ', '"{}""x"', ' "{}"', '"{}', "{}.0"
            ).format(text)

        def make_csv(header: str, row_template: str) -> str:
            notes = [
                "",
                '"a, ""b"", c"',
                'say "hi"',
                '"' + 'long ""quoted"" note, ' * 3000 + '"',
            ]
            lines = [
                row_template.format(
                    id=format_field(self.written_id()),
                    grade=format_field(self.grade()),
                    note=self.sometimes(*notes),
                )
                for _ in range(12)
            ]
            lines = [
                self.sometimes(
                    line, "", " ", "eye1", ",,,", "new,2.5", "new,n/a", "new,3"
                )
                for line in lines
            ]
            return self.random.choice(["\n", "\r\n"]).join(
                [header, *lines]
            ) + self.random.choice(["", "\n"])

        layouts = [
            ("id_code,diagnosis", "{id},{grade}"),
            (
                f'{BYTE_ORDER_MARK}"Image name", Retinopathy grade ,note',
                "{id},{grade},{note}",
            ),
            (
                '"note, long",diagnosis,,Image name,id_code',
                "{note},{grade},,{id},other",
            ),
            ("ID_CODE,diagnosis", "{id},{grade}"),
            ("", "{id},{grade}"),
        ]
        texts = [
            None,
            "",
            "id_code,diagnosis\n",
            "id_code",
            *(make_csv(*layout) for layout in layouts * 4),
        ]
        datasets = ["A", "B", "", "a/1"]
        return [
            (key, self.random.choice(datasets), self.instant(), text)
            for key, text in enumerate(texts)
        ]

    def file_listing(self):
        paths = [
            "top.pth",
            "checkpoints/x/best.pth",
            "checkpoints/a.PTH",
            "checkpoints/a.pth.tmp",
            "a/images/.png",
        ]
        paths += [
            "a/images/hot.png",
            "a/images/old/eye1.png",
            "b/test/hot.jpg",
            "b/test/eye.2.",
            "a/images/眼.png",
        ]
        for folder, default_extension in (
            ("a/images", ".png"),
            ("b/train", ".jpg"),
            ("b/test", ".jpg"),
            ("b/spare", ".jpg"),
        ):
            for index in range(28):
                extensions = {
                    self.sometimes(
                        default_extension, ".png", ".jpg", ".PNG", "", ".png.png"
                    )
                    for _ in range(2)
                }
                paths += [
                    f"{folder}/eye{index}{extension}"
                    for extension in sorted(extensions)
                ]
        return [
            (
                path,
                self.sometimes(2048, None, 0, 2**33),
                self.sometimes(self.instant(), None),
            )
            for path in paths
        ]

    def picture(self) -> np.ndarray:
        height, width = (
            self.sometimes(self.random.randint(5, 24), 1, 2) for _ in range(2)
        )
        channels = self.random.choice([1, 3, 3, 4])
        foreground_mask = self.numbers.random((height, width, 1)) < self.random.choice(
            [0.1, 0.4, 0.6, 0.9]
        )
        image = np.where(
            foreground_mask,
            self.numbers.integers(0, 256, (height, width, channels)),
            self.random.choice([0, 10]),
        )
        return self.sometimes(image, image * 0, image * 0 + 77)

    def photos(self):
        def make_row(path: str, bgr_image: np.ndarray) -> tuple:
            camera = self.sometimes("cam", None, "unknown", "Cam")
            return make_photo_row(
                path,
                bgr_image,
                *self.image(),
                camera,
                self.sometimes(self.instant(), None),
            )

        rows = [make_row(f"p/{index}.png", self.picture()) for index in range(70)]
        rows.append(
            make_row("p/large.png", self.numbers.integers(0, 256, (30, 250, 3)))
        )
        malformed = [(-1, -1, -1, b""), (None, 2, 3, bytes(6)), (2, 2, 3, None)]
        malformed += [(0, 5, 3, b""), (-1, -1, 3, bytes(3)), (2**16, 2**16, 1, b"")]
        malformed += [(2, 2, 3, bytes(11)), (1, 1, None, b"0"), (1, 1, 2, b"00")]
        return rows + [
            (f"broken/{key}.png", "A", "hot", "cam", START_TIME, *fields)
            for key, fields in enumerate(malformed)
        ]

    def uploads(self):
        image = self.numbers.integers(0, 256, (9, 12, 3))
        png, jpeg = encode_png(image), encode_jpeg(image)
        corrupt_png = png[:70] + bytes([png[70] ^ 1]) + png[71:]
        contents = [
            png,
            png,
            jpeg,
            jpeg,
            png[:-20],
            jpeg[:-20],
            corrupt_png,
            b"",
            None,
            b"text",
            b"\xff\xd8\xff\xd9",
        ] * 3
        names = ["x.png", "x.jpg", "x.PNG", "x.jpeg"]
        rows = [
            (
                key,
                self.random.choice(names),
                self.sometimes("cam", None, "unknown"),
                self.instant(),
                content,
            )
            for key, content in enumerate(contents)
        ]
        return self.with_copies(rows)

    def image_features(self):
        return [
            (key, *self.image(), self.grade(), self.vector(32), self.instant())
            for key in self.ids(200)
        ]

    def saved_models(self):
        def make_head(n_outputs: int, n_features: int = 32) -> tuple[list, list]:
            return (
                self.numbers.normal(size=(n_outputs, n_features)).tolist(),
                self.numbers.normal(size=n_outputs).tolist(),
            )

        weights, bias = make_head(4)
        heads = [
            make_head(4),
            make_head(5),
            make_head(4),
            make_head(5),
            ([[0.0] * 32] * 4, [-1.0] * 4),
            make_head(4, 24),
            make_head(3),
            (None, None),
        ]
        heads += [
            (weights, None),
            (weights, bias[:3]),
            ([None, *weights[1:]], bias),
            (weights, [math.nan, *bias[1:]]),
        ]
        heads += [([[None] * 32, *weights[1:]], bias)]
        preps = ["pad", "crop_pad", "equalize"]
        return [
            (
                key,
                "model",
                self.random.choice("xy"),
                preps[key % 3],
                key % 2 == 0,
                *head,
                START_TIME + timedelta(key // 3),
            )
            for key, head in enumerate(heads, 1)
        ]

    def model_outputs(self):
        rows = []
        for key in self.ids(1200):
            model_id = self.random.choice([1, 1, 1, 2, 2, 3, 4, 6, 404])
            logits = self.vector(
                self.random.choice([4, 5]) if model_id == 6 else 5 - model_id % 2
            )
            prep = self.sometimes("pad", None, "equalize", "PAD")
            rows.append(
                (
                    key,
                    model_id,
                    *self.image(),
                    prep,
                    self.grade(),
                    logits,
                    self.instant(),
                )
            )
        edge_cases = [
            (7, dataset, grade, [-1.0] * 4) for dataset in "AB" for grade in (0, 1, 3)
        ]
        edge_cases += [
            (8, "A", 2, [0.5] * 5),
            (8, "A", 3, [1.5] * 5),
            (9, "B", 3, [1.0, 1.0, 1.0, -1.0]),
        ]
        edge_cases += [
            (10, "A", 0, [9.0, 0.0, 0.0, 0.0, 0.0]),
            (11, "A", 1, [9.0, 0.0, 0.0, 0.0, 0.0]),
        ]
        for key, (model_id, dataset, grade, logits) in enumerate(edge_cases):
            rows.append(
                (key, model_id, dataset, f"eye{key}", "pad", grade, logits, START_TIME)
            )
        return self.with_copies(rows)

    def layer_captures(self):
        rows = []
        for key in self.ids(60):
            n_maps, side = self.random.choice([(2, 3), (3, 7), (4, 1), (1, 30)])
            tensors = (self.vector(n_maps * side * side) for _ in range(2))
            rows.append(
                (key, self.random.randint(1, 3), *self.image(), n_maps, side, *tensors)
            )
        degenerate = [
            (1, 2, [3.0] * 4, [1.0] * 4),
            (1, 2, [1.0] * 4, [-1.0] * 4),
            (0, 0, [], []),
            (1, -1, [1.0], [1.0]),
        ]
        return rows + [
            (key, 1, "A", "hot", *fields)
            for key, fields in enumerate([*degenerate, (2**30, 2**30, [], [])])
        ]

    def epoch_log(self):
        rows = []
        for key in self.ids(250):
            run_id = self.random.choice([1] * 6 + list(range(2, 14)))
            accuracy = self.sometimes(
                self.random.choice([0.5, 50.0, 0.25, 1.0]),
                0.0,
                -1.0,
                *NON_FINITE_VALUES,
            )
            epoch, planned_epochs = self.random.randint(1, 12), self.random.choice(
                [5, 10]
            )
            rows.append(
                (
                    key,
                    run_id,
                    key % 3,
                    epoch,
                    planned_epochs,
                    self.loss(),
                    self.loss(),
                    accuracy,
                    self.instant(),
                )
            )
        rows += [
            (epoch, 20, 1, epoch, 90, None, None, None, START_TIME)
            for epoch in range(1, 70)
        ]
        return self.with_copies(rows)

    def step_log(self):
        rows = []
        for key in self.ids(400):
            run_id = self.random.choice([1, 1, 2, 3, 4])
            phase_key = (
                run_id,
                self.random.randint(1, 3),
                self.sometimes("train", "val", "Val"),
            )
            batch = (
                self.random.randint(1, 6),
                self.sometimes(32, 7, 0, -1),
                self.loss(),
                self.sometimes(5, None),
            )
            elapsed = timedelta(
                minutes=5 * self.random.randrange(150),
                microseconds=self.sometimes(0, 1),
            )
            rows.append((key, *phase_key, *batch, START_TIME + elapsed))
        return self.with_copies(rows)


def generate_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _DirtyDataGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}
