"""Fixed vocabularies of the supported raw layouts.

These values must match the exporting systems exactly, so they are stated here once, in their
natural order, and every job takes them from this module.
"""

from __future__ import annotations

# The 41 variable names of the ICU record files, in the order the record format defines them:
# five time-0 descriptors (Age, Gender, Height, ICUType, Weight) followed by the measured series.
RECORD_VARIABLES = [
    "Age", "Gender", "Height", "ICUType", "Weight", "Albumin", "ALP", "ALT", "AST", "Bilirubin", "BUN",
    "Cholesterol", "Creatinine", "DiasABP", "FiO2", "GCS", "Glucose", "HCO3", "HCT", "HR", "K", "Lactate", "Mg",
    "MAP", "MechVent", "Na", "NIDiasABP", "NIMAP", "NISysABP", "PaCO2", "PaO2", "pH", "Platelets", "RespRate",
    "SaO2", "SysABP", "Temp", "TroponinI", "TroponinT", "Urine", "WBC",
]

# The 41 names in byte order: the variable axis of dense record matrices.
RECORD_VARIABLES_SORTED = sorted(RECORD_VARIABLES)

# Marker line at the top of every record file; its value is the record id, not a reading.
RECORD_ID_PARAMETER = "RecordID"

# The 37 time-varying series of the record files, in the column order of exported forecast tables.
SERIES_VARIABLES = [
    "HR", "MAP", "SysABP", "DiasABP", "NIMAP", "NISysABP", "NIDiasABP", "Temp", "RespRate", "GCS", "Urine",
    "Weight", "FiO2", "MechVent", "SaO2", "PaO2", "PaCO2", "pH", "HCT", "K", "Na", "Glucose", "BUN",
    "Creatinine", "HCO3", "Mg", "Platelets", "WBC", "Lactate", "ALP", "ALT", "AST", "Bilirubin", "Albumin",
    "TroponinT", "TroponinI", "Cholesterol",
]

# Body-sensor tag ids, in tag-index order 0-3; each tag reports x, y and z.
SENSOR_TAGS = ["031-100-402-017", "031-100-402-058", "047-200-113-090", "047-200-119-204"]
SENSOR_AXES = ["x", "y", "z"]

# Activity names of the sensor log merged into 7 classes.
ACTIVITY_CLASSES = {
    "walking": 0,
    "falling": 1,
    "lying": 2,
    "lying down": 2,
    "sitting": 3,
    "sitting down": 3,
    "standing up from lying": 4,
    "standing up from sitting": 4,
    "standing up from sit on grnd": 4,
    "on all fours": 5,
    "sitting on the ground": 6,
}

# Clinical features of the ICU chart table (every column between the keys and the label).
CHART_FEATURES = [
    "gender", "age", "re_admission", "mechvent", "fio2", "gcs", "hr", "sysbp", "meanbp", "diabp", "rr",
    "spo2", "temp_c", "potassium", "sodium", "glucose", "creatinine", "wbc", "platelets", "lactate", "sofa",
    "sirs", "urine_output", "max_dose_vaso",
]
CHART_LABEL = "mortality_90d"

# Value/mask column pairs of the wide admission and station exports.
ADMISSION_VALUE_COLUMNS = [f"value_{i}" for i in range(12)]
STATION_VALUE_COLUMNS = [f"value_{i}" for i in range(5)]
