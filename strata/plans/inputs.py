"""The cleaned inputs most jobs start from, built lazily from the extract
tables under a root folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import crosswalk, delivery, raw, trusted
from strata import schemas
from strata.sources import extracts
from strata.sources.files import read_envelope


@dataclass
class Inputs:
    spark: SparkSession
    root: str

    def extract(self, name: str) -> DataFrame:
        return extracts.read_extract(self.spark, self.root, name)

    @cached_property
    def raw_banks(self) -> DataFrame:
        return raw.raw_banks(self.extract(extracts.BANK_REGISTRY))

    @cached_property
    def raw_employers(self) -> DataFrame:
        return raw.raw_employers(self.extract(extracts.EMPLOYER_RATINGS))

    @cached_property
    def raw_complaints(self) -> DataFrame:
        return raw.raw_complaints(self.extract(extracts.COMPLAINT_EXTRACTS))

    @cached_property
    def registry_records(self) -> DataFrame:
        return crosswalk.flatten_responses(self.extract(extracts.REGISTRY_PAGES))

    @cached_property
    def crosswalk(self) -> DataFrame:
        return crosswalk.build_crosswalk(self.registry_records)

    @cached_property
    def banks(self) -> DataFrame:
        return trusted.clean_banks(self.raw_banks, self.crosswalk)

    @cached_property
    def employers(self) -> DataFrame:
        return trusted.clean_employers(self.raw_employers)

    @cached_property
    def complaints(self) -> DataFrame:
        return trusted.clean_complaints(self.raw_complaints)

    @cached_property
    def by_institution(self) -> DataFrame:
        return delivery.complaints_by_institution(self.complaints)

    @cached_property
    def by_group(self) -> DataFrame:
        return delivery.complaints_by_group(self.complaints)

    @cached_property
    def delivery(self) -> DataFrame:
        return delivery.deliver_banks(self.banks, self.employers, self.complaints)


class FileInputs(Inputs):
    """The same inputs read from the original file formats: a tab-separated
    registry extract, a pipe-separated employer scrape, a folder of
    semicolon-separated Latin-1 quarterly complaint files and a folder of
    saved registry responses (one JSON document per file)."""

    def __init__(self, spark: SparkSession, banks: str, employers: str, complaints: str, responses: str):
        super().__init__(spark, "")
        self.paths = {"banks": banks, "employers": employers, "complaints": complaints, "responses": responses}

    def extract(self, name: str) -> DataFrame:
        raise NotImplementedError("file inputs have no extract tables")

    @cached_property
    def raw_banks(self) -> DataFrame:
        return raw.read_bank_files(self.spark, self.paths["banks"], columns=schemas.BANK_COLUMNS)

    @cached_property
    def raw_employers(self) -> DataFrame:
        return raw.read_employer_files(self.spark, self.paths["employers"], columns=schemas.EMPLOYER_COLUMNS)

    @cached_property
    def raw_complaints(self) -> DataFrame:
        files = raw.read_complaint_files(self.spark, self.paths["complaints"])
        return files.toDF(*schemas.COMPLAINT_COLUMNS, *files.columns[len(schemas.COMPLAINT_COLUMNS):])

    @cached_property
    def registry_records(self) -> DataFrame:
        pages = read_envelope(self.spark, self.paths["responses"], schemas.REGISTRY_RESPONSE)
        return crosswalk.flatten_responses(pages)
