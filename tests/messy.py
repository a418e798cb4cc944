"""Generate random tables with data quality issues. All rows are synthetic, including corrupt text."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from sanimart import model
from sanimart.functions.demographics import AGE_BANDS
from tests.datasets import TABLE_ALIASES

EDGE_CASE_DATES = (
    "20230229",
    "2023-02-29",
    "2024-2-9",
    "2024-03-01",
    "20240301",
    "00000000",
    "15821010",
)
EDGE_CASE_COSTS = (
    "1,005",
    "1.005",
    "-0,004",
    "-0.005",
    "12.34,5",
    "9999999999,995",
    "9999999999.994",
)
EDGE_CASE_PERIODS = (
    "1999",
    "2000",
    "2030-12-31",
    "2031",
    "2021-02-30",
    "2021-07",
    "0000",
)
OUT_OF_RANGE_INDICATOR_VALUES = ("-5", "1.5", "100.000.000", "2.147.483.648", "9" * 14)
BOUNDARY_INDICATOR_VALUES = (
    "0,4",
    "0,5",
    "1,00005",
    "49,995",
    "90",
    "100,004",
    "100,005",
    "1.234",
    "-0,004",
)
BOUNDARY_COVERAGES = (
    0,
    "24.99",
    25,
    "49.99",
    50,
    90,
    "90.01",
    95,
    100,
    "100.01",
    "-0.01",
    "999.99",
)
VARIABLES = (
    "esgoto_tratado",
    "agua_tratada",
    "renda_per_capita",
    "idhm",
    "populacao",
    "lixo",
)
DISEASE_FLAGS = [name for name in model.DISEASES.columns if name.startswith("fl_")]


class MessyDataGenerator:
    """Generate low-cardinality tables with frequent ties, duplicates, nulls, orphans and edge cases.

    Keys are skewed: the first municipality, category, patient, facility, procedure and updated
    admission are hot keys.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {name: getattr(self, name)() for name in TABLE_ALIASES}
        for name, rows in tables.items():
            for row_number, row in enumerate(rows, 1):
                row.setdefault(TABLE_ALIASES[name].key, row_number)
            if name in ("events", "figures"):
                rows += self.random.choices(rows, k=len(rows) // 8)
            self.random.shuffle(rows)
        return tables

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *odd, share=0.12):
        return self.pick(*odd) if self.random.random() < share else default

    def key(self, cardinality: int) -> int:
        return self.mostly(self.random.randint(1, cardinality), 1, share=1 / 3)

    def link(self, cardinality: int, share=0.12) -> int | None:
        return self.mostly(
            self.key(cardinality), None, None, 9_000_000_000, share=share
        )

    def flag(self) -> bool | None:
        return self.pick(True, True, False, False, None)

    def day(self) -> date:
        base_date = self.pick(
            *(date(year, 1, 1) for year in range(2020, 2026)), date(2024, 2, 29)
        )
        max_offset_days = self.pick(3, 70)
        return base_date + timedelta(
            self.random.randint(-max_offset_days, max_offset_days)
        )

    def time(self) -> datetime:
        month_start = datetime(self.pick(2023, 2024, 2025), self.pick(1, 3), 1)
        return month_start - timedelta(microseconds=self.pick(0, 1))

    def code(self) -> str:
        return self.pick("A", "B", "C") + self.pick("00", "09", "10", "49", "50", "99")

    def padded(self, text: str) -> str:
        return self.mostly(text, f" {text}  ", text.lower(), text.upper(), f"{text} ")

    def raw(self, default: str, *odd: str) -> str | None:
        malformed = (
            None,
            "",
            "  ",
            "...",
            "1e3",
            f"{default}\n",
            f"\t{default}",
            f"{default}\xa0",
            "٣",
        )
        return self.mostly(self.padded(default), *malformed, *odd, *odd, share=0.2)

    def municipalities(self) -> list[dict]:
        return [
            {
                "co_ibge_7": self.mostly(7000 + n, 6999 + n, share=0.06),
                "co_ibge_6": 600 + n,
                "co_mun_res": self.mostly(600 + n, 500 + n, 601 + n),
                "ds_municipio": self.mostly(
                    self.padded(f"São Tomé {n // 2}"), 'a;"b"\r\n', "", "n" * (99 + n)
                ),
                "nu_populacao": self.mostly(
                    self.pick(1000, 2000, 2_000_000_000), None, n % 2
                ),
                "nu_area_km2": self.mostly(4, None, "0.0001", n % 2),
                "co_regiao_saude": self.pick(1, 2, None),
                "ds_regiao_saude": self.pick("Polo A", "Polo B", None),
                "co_uf": self.pick(11, 11, 12, 13),
                "sg_uf": self.padded(self.pick("AA", "BB")),
                "ds_estado": self.pick("Alfa", "Beta"),
                "co_regiao": self.pick(1, 2),
                "ds_regiao": self.pick("Norte", "Sul"),
            }
            for n in range(1, 31)
        ]

    def disease(self, level: str, *parent_ids: int | None) -> dict:
        start_code, end_code = sorted([self.code(), self.code()])
        return {
            "id_pai": self.mostly(self.pick(*parent_ids), None, 999, share=0.2),
            "tp_nivel": level,
            "co_cid": self.padded(self.mostly(self.code(), "B991", "É10")),
            "ds_cid": self.mostly("doença", "d" * 401, share=0.05),
            "co_cid_inicio": self.mostly(self.padded(start_code), None),
            "co_cid_fim": self.mostly(self.padded(end_code), None, "A00"),
            **{name: self.flag() for name in DISEASE_FLAGS},
        }

    def diseases(self) -> list[dict]:
        chapters = [self.disease(model.CHAPTER, None) for _ in range(4)]
        groups = [self.disease(model.GROUP, *range(1, 5)) for _ in range(10)]
        categories = [self.disease(model.CATEGORY, *range(5, 15)) for _ in range(16)]
        # Set every disease flag on the hot category so that each analysis has enough input rows.
        for first_row, parent_id in [
            (chapters[0], None),
            (groups[0], 1),
            (categories[0], 5),
        ]:
            first_row.update(dict.fromkeys(DISEASE_FLAGS, True), id_pai=parent_id)
        return chapters + groups + categories

    def bands(self) -> list[dict]:
        regular_ranges = [(0, 25), (25, 50), (50, 75), (75, 100), (90, None)]
        edge_case_ranges = [(90, 95), (30, 30), (-5, 0), (60, 10)]
        return [
            {"ds_nivel": f"nível {min(n, 6)}", "nu_perc_min": low, "nu_perc_max": high}
            for n, (low, high) in enumerate(regular_ranges + edge_case_ranges)
        ]

    def outcomes(self) -> list[dict]:
        flags = [
            (False, True, False),
            (True, False, None),
            (None, True, True),
            (True, True, False),
        ]
        return [
            {
                "co_desfecho": min(n, 6),
                "fl_obito": died,
                "fl_alta": discharged,
                "fl_transferencia": transferred,
            }
            for n, (died, discharged, transferred) in enumerate(flags * 2)
        ]

    def facilities(self) -> list[dict]:
        return [
            {
                "id_municipio": self.link(30),
                "co_cnes": min(n, 18),
                "ds_estabelecimento": f"Hospital {n}",
                "ds_natureza_juridica": self.pick("Pública", "", None),
                "ds_tipo_unidade": self.mostly("Geral", None, "t" * 81),
                "nu_leitos_sus": self.pick(10, 32767, 0, -1, None),
            }
            for n in range(1, 21)
        ]

    def patients(self) -> list[dict]:
        return [
            {
                "nu_idade_anos": self.pick(
                    -1, 0, 4, 5, 12, 13, 17, 18, 39, 40, 59, 60, 130, 131
                ),
                "ds_sexo": self.mostly(
                    self.padded(self.pick("M", "F", "I")), None, "", " ", "X"
                ),
                "ds_raca_cor": self.mostly(
                    self.padded("Parda"), "", "r" * 31, "r" * 30 + " "
                ),
                "ds_escolaridade": self.pick("Médio", None, " "),
            }
            for _ in range(250)
        ]

    def snapshots(self) -> list[dict]:
        return [
            {
                "id_municipio": self.random.randint(1, 32),
                "dt_referencia": date(
                    self.random.randint(2017, 2026), self.pick(1, 7), 1
                ),
                "id_nivel_saneamento": self.link(9),
                "nu_perc_esgoto_tratado": self.mostly(
                    self.pick(*BOUNDARY_COVERAGES), None
                ),
                "nu_perc_agua_tratada": self.mostly(self.random.randint(30, 101), None),
                "vl_renda_media_per_capita": self.mostly(
                    self.pick(500, 900, 1500), None, 0, -1
                ),
                "nu_idhm": self.mostly(self.pick("0.5", "0.7", 1), None, "1.0001"),
                "nu_populacao": self.mostly(
                    self.pick(1000, 2000, 5000), None, 0, 2_000_000_000
                ),
                "ds_ano_referencia": self.mostly(
                    self.pick(2000, 2020, 2030), None, 1999, 2031
                ),
                "dt_carga_etl": self.mostly(self.time(), None),
            }
            for _ in range(400)
        ]

    def investments(self) -> list[dict]:
        return [
            {
                "id_municipio": self.random.randint(3, 32),
                "dt_referencia": date(
                    self.random.randint(2020, 2024), self.pick(1, 7), 1
                ),
                "ds_tipo_investimento": self.mostly(
                    self.padded("Rede de esgoto"), "k" * 81
                ),
                "vl_investimento": self.pick(0, 1000, 1000, 500_000, -1000),
            }
            for _ in range(70)
        ]

    def admission(self, odd: float) -> dict:
        admission_date = self.day()
        stay_days = self.mostly(self.pick(0, 1, 2, 5, 30), -1, 400, share=odd)
        cost = self.random.randint(0, 40) * Decimal("12.50")
        aih = f"{self.random.randint(0, 400):013d}"
        return {
            "id_cid10_categoria": self.mostly(
                14 + self.key(16), None, 999, 6, share=odd
            ),
            "id_municipio": self.mostly(self.key(29), 31, 999, share=odd),
            "dt_internacao": admission_date,
            "dt_alta": self.mostly(
                admission_date + timedelta(self.mostly(stay_days, 0, -40)), None
            ),
            "id_paciente": self.link(250, odd),
            "id_estabelecimento": self.link(20, odd),
            "co_procedimento": self.mostly(f"0{self.key(25)}", None, "01 ", ""),
            "id_desfecho": self.mostly(self.link(8, odd), None, share=0.3),
            "co_tipo_leito": self.pick("UTI", "CLINICO", None),
            "vl_total_internacao": self.mostly(
                cost, "-0.01", "9999999999.99", 2500, share=odd
            ),
            "nu_dias_permanencia": stay_days,
            "nu_dias_uti": self.mostly(self.pick(0, 1, None), -1, 32767, share=odd),
            "fl_obito": self.flag(),
            "fl_internacao_eletiva": self.flag(),
            "fl_gestante": self.flag(),
            "co_aih": self.mostly(
                aih, None, "", "000", "0" * 13, f"{aih}  ", f" {aih}", "\\N"
            ),
            "ds_competencia": self.mostly(
                "202012", None, "202013", "202001 ", "202001\n", ""
            ),
        }

    def admissions(self) -> list[dict]:
        return [
            {
                "id_internacao": n + n // 200,
                "dt_carga_etl": self.mostly(self.time(), None),
                **self.admission(odd=0.1),
            }
            for n in range(1, 1501)
        ]

    def event(self) -> dict:
        values = self.admission(odd=0.02)
        null_columns = [name for name in values if self.random.random() < 0.015]
        null_columns += [
            name for name in ("id_desfecho", "fl_obito") if self.random.random() < 0.3
        ]
        operation = self.pick(model.INSERT, model.UPDATE, model.UPDATE)
        omit_rate = 0.03 if operation == model.INSERT else 0.75
        return {
            "id_lote": self.random.randint(1, 100),
            "tp_operacao": operation,
            "dt_recebimento": datetime(2026, 4, self.random.randint(1, 30)),
            "id_internacao": self.mostly(self.key(205), None, 1510, 99_999, share=0.05),
            "ls_nulas": null_columns,
            **{
                name: self.mostly(value, None, share=omit_rate)
                for name, value in values.items()
            },
        }

    def events(self) -> list[dict]:
        return [self.event() for _ in range(1200)]

    def municipality_code(self) -> str | None:
        code = self.pick(7000, 600, 600, 500) + self.key(4)
        return self.raw(
            str(code), f"000{code}", f"+{code}", f"{code}.0", "-601", "2147483648"
        )

    def line(self) -> dict:
        source, date_text, cost_text = self.pick(
            (model.HOSPITAL_SOURCE, "20240229", "1.000,50"),
            (model.INTEGRATED_SOURCE, "2024-02-29", "1000.5"),
        )
        diagnosis = self.pick("A09", self.code()) + self.pick("", "1", ".1")
        return {
            "ds_fonte": source,
            "ds_arquivo": self.pick("a", "a", "A", "z", "é", "ﬁ", "\U00020000")
            + ".csv",
            "dt_recebimento": self.time(),
            "co_aih": self.raw(
                f"{self.random.randint(1, 500):013d}", "0" * 13, "1" * 14, "1" * 12
            ),
            "co_cid": self.raw(diagnosis, "A0", "é10", "Z99"),
            "co_municipio": self.municipality_code(),
            "sg_uf": self.raw("AA", "BB"),
            "dt_internacao": self.raw(date_text, *EDGE_CASE_DATES),
            "dt_alta": self.raw(date_text, *EDGE_CASE_DATES),
            "nu_idade": self.raw(
                self.pick("7", "007", "40"), "-1", "32768", "-32768", "7,0"
            ),
            "ds_sexo": self.raw(self.pick("M", "Masculino", "F"), "X", "ignorado"),
            "vl_total": self.raw(cost_text, *EDGE_CASE_COSTS),
            "nu_dias_permanencia": self.raw("3", "-1", "-0", "32767", "9" * 50),
            "co_procedimento": self.raw("0301010072", "0" * 11),
            "co_desfecho": self.raw(str(self.random.randint(0, 7)), "40000"),
            "co_cnes": self.raw(
                str(self.random.randint(15, 19)), "2147483647", "2147483648"
            ),
            "ds_observacao": self.mostly(None, 'linha;"com"\nquebra ' * 1000),
        }

    def extract(self) -> list[dict]:
        return [self.line() for _ in range(1200)]

    def figure(self) -> dict:
        period = str(self.random.randint(2017, 2028)) + self.pick(
            "", "-01-01", "-07-01"
        )
        return {
            "dt_recebimento": self.time(),
            "co_municipio": self.municipality_code(),
            "ds_periodo": self.raw(period, *EDGE_CASE_PERIODS),
            "ds_variavel": self.raw(
                self.pick(*VARIABLES, "investimento", "investimento")
            ),
            "ds_tipo_investimento": self.raw("Drenagem", "k" * 80, "k" * 81),
            "ds_valor": self.raw(
                self.pick(*BOUNDARY_INDICATOR_VALUES), *OUT_OF_RANGE_INDICATOR_VALUES
            ),
        }

    def figures(self) -> list[dict]:
        return [self.figure() for _ in range(1500)]

    def populations(self) -> list[dict]:
        age_ranges = [(band.youngest, band.oldest) for band in AGE_BANDS]
        return [
            {
                "id_municipio": municipality_id,
                "nu_ano": year,
                "nu_idade_min": min_age,
                "nu_idade_max": max_age,
                "nu_populacao": self.mostly(
                    self.pick(7, 900, 2**31 - 1), None, 0, -5, share=0.03
                ),
            }
            for municipality_id in range(1, 9)
            for year in range(2017, 2026)
            for min_age, max_age in [*age_ranges, (0, 130)]
            for _ in range(self.mostly(1, 0, 2, 2))
        ]
