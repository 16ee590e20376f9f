"""Declared schemas and the fixed vocabularies of the surveillance domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The four notifiable diseases and the message topic of each.
DISEASE_TOPICS = {
    "Dengue": "notif_dengue",
    "Leptospirosis": "notif_leptospirosis",
    "Meningitis Viral": "notif_mening_viral",
    "Meningitis Bacteriana": "notif_mening_bact",
}
DISEASES = list(DISEASE_TOPICS)
TOPIC_DISEASE = {topic: disease for disease, topic in DISEASE_TOPICS.items()}

# Case states: a case is open while notified or in follow-up.
NOTIFIED, FOLLOW_UP, CONFIRMED, RULED_OUT = "notificado", "seguimiento", "confirmado", "descartado"
OPEN_STATES = [NOTIFIED, FOLLOW_UP]

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

# Fields every notification payload starts with.
SHARED_FIELDS = [
    ("nombre", S), ("apellido", S), ("direccion", S), ("localidad", S), ("departamento", S),
    ("latitud", D), ("longitud", D), ("cedula", S), ("fecha_nacimiento", S),
    ("fecha_inicio_sintomas", S), ("edad", I), ("sexo", S), ("evento", S), ("telefono", S),
    ("celular", S), ("prestador", S), ("internado", S), ("tipo_internado", S),
]

# Fields of each disease's own payload, in message order.
TOPIC_FIELDS = {
    "notif_dengue": [
        ("fiebre", S), ("dolor_abdominal_intenso_continuo", S), ("cefalea", S), ("edemas", S),
        ("dolor_retroorbitario", S), ("sangrado_mucosas", S), ("nauseas_vomitos", S),
        ("sangrado_grave", S), ("exantema", S), ("letargia_irritabilidad", S),
        ("mialgias_artralgias", S), ("shock", S), ("hematocrito", I), ("plaquetas", I),
        ("leucocitos_sangre", I),
    ],
    "notif_leptospirosis": [
        ("fiebre", S), ("cefalea", S), ("sindrome_hemorragiparo", S), ("mialgias_artralgias", S),
        ("compromiso_renal", S), ("compromiso_hepatico", S), ("sintomatologia_digestiva", S),
        ("ictericia", S), ("hiperemia_conjuntival", S), ("neumonia_neumonitis", S),
        ("lesiones_piel", S), ("hematocrito", I), ("plaquetas", I), ("leucocitos_sangre", I),
        ("funcion_hepatica_bt", D), ("funcion_hepatica_tgo", D), ("funcion_hepatica_ldh", D),
        ("funcion_hepatica_tgp", D), ("funcion_renal_azoemia", D), ("funcion_renal_creatinemia", D),
    ],
    "notif_mening_viral": [
        ("fiebre", S), ("convulsion", S), ("petequias", S), ("signos_irritacion_meningea", S),
        ("alteracion_conciencia", S), ("hipopefusion_periferica", S), ("paciente_grave", S),
        ("directo_lcr", S), ("aspecto_lcr_citoquimico", S), ("glucosa_lcr", D),
        ("proteinas_lcr", D), ("leucocitos_lcr", I), ("predominio", S),
    ],
}
TOPIC_FIELDS["notif_mening_bact"] = list(TOPIC_FIELDS["notif_mening_viral"])


def union_disease_fields() -> list[tuple[str, T.DataType]]:
    """Every disease field once, in first-seen order."""
    seen: dict[str, T.DataType] = {}
    for fields in TOPIC_FIELDS.values():
        for name, dtype in fields:
            seen.setdefault(name, dtype)
    return list(seen.items())


def payload_schema(topic: str | None = None, extra: list[tuple[str, T.DataType]] | None = None) -> T.StructType:
    """Declared payload of one topic (or of all topics when None), all nullable."""
    own = TOPIC_FIELDS[topic] if topic else union_disease_fields()
    fields = SHARED_FIELDS + own + [("timestamp", T.TimestampNTZType())] + (extra or [])
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def text_schema(schema: T.StructType) -> T.StructType:
    """The same field names, every one but the integers read as text.

    A text field accepts any JSON token and is typed afterwards. An integer field
    takes only JSON integers: quoted digits and 42.0 are none.
    """
    return T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, T.IntegerType) else T.StringType())
                         for f in schema.fields])


# Raw delivery of the message stream (Kafka-shaped: topic, partition, offset, time, key, value).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", S), T.StructField("kpartition", I), T.StructField("koffset", T.LongType()),
    T.StructField("ktimestamp", T.TimestampNTZType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

LAB_ROW = T.StructType([
    T.StructField("fecha_muestra", T.DateType()), T.StructField("estado", S),
    T.StructField("test", S), T.StructField("resultado", S),
])

LAB_SCHEMA = T.StructType([
    T.StructField("cedula", S), T.StructField("nombre", S), T.StructField("apellido", S),
    T.StructField("evento", S), T.StructField("fecha_muestra", T.DateType()),
    T.StructField("estado", S), T.StructField("test", S), T.StructField("resultado", S),
])

ADDRESS_SCHEMA = T.StructType([
    T.StructField("nombre_via", S), T.StructField("num_puerta", D), T.StructField("letra_puerta", S),
    T.StructField("localidad", S), T.StructField("departamento", S),
    T.StructField("latitud", D), T.StructField("longitud", D),
])
ADDRESS_COLUMNS = [f.name for f in ADDRESS_SCHEMA.fields]

# Grid covariates of the risk model, in model order.
COVARIATES = ["dengue_TS", "dis_ciudad", "bio1_mean", "den_pob", "Alt_mean",
              "bio19_mean", "OrientNS", "bio15_mean"]

CASE_COLUMNS = ["case_id", "cedula_id", "evento", "onset", "estado", "AE", "SE"]
