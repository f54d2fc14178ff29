"""Field rules: how each flat-table column is read from an encounter's
observations.  Rules are immutable data; ``decode.py`` turns them into Spark
column expressions.

Three rule profiles exist, one per version of the flat table:

* ``current``: rules scoped by form, multi-valued text joined, 69 fields.
* ``legacy``: the first version; no form test, first-value reads, 54 fields.
* ``form_scoped``: the first shadow version; rules scoped by form, 68 fields.

Codes are not comparable across profiles (a scheduled visit is 1, 3 and 2).
Answer and concept ids are the clinic dictionary's ids, kept as text because
they are matched as text inside the packed string.
"""

from __future__ import annotations

from dataclasses import dataclass

# Encounter types (forms) of the cervical cancer screening programme.
SCREENING_FORM = 69
DYSPLASIA_FORM = 70
PATHOLOGY_FORM = 147
PROGRAMME_FORMS = (SCREENING_FORM, DYSPLASIA_FORM, PATHOLOGY_FORM)

# Column types, by Spark SQL name.
TINY, SMALL, INT, FLOAT, DT, STR = "tinyint", "smallint", "int", "float", "timestamp_ntz", "string"

# Kinds of field.
CODED = "coded"          # first matching answer rule gives a small code
VALUES = "values"        # all values of the concept (text joined, typed: first)
TIMES = "times"          # the concept's time, read from the observation times
FIRST = "first"          # legacy raw first-value read
DIGITS = "digits"        # legacy leading-digits read
ALWAYS_NULL = "null"     # a column the version declares but never fills


@dataclass(frozen=True)
class FieldRule:
    column: str
    type: str
    forms: tuple[int, ...] | None  # None: any form
    concept: str
    kind: str
    answers: tuple[tuple[str, int], ...] = ()
    # Read values of this concept instead of ``concept`` (presence is still
    # tested on ``concept``).
    read_concept: str | None = None
    # Only decode when this whole answer of ``concept`` is present.
    when_answer: str | None = None
    # Coded rules match an answer prefix rather than the whole entry.
    prefix_match: bool = False
    # Coded rules look for the answer in the packed string itself, so one quoted
    # inside a note counts too.
    anywhere: bool = False


def _f(column, type_, forms, concept, kind, answers=(), **kw) -> FieldRule:
    if isinstance(forms, int):
        forms = (forms,)
    return FieldRule(column, type_, forms, concept, kind, tuple(answers), **kw)


def coded(column, type_, forms, concept, answers, **kw) -> FieldRule:
    return _f(column, type_, forms, concept, CODED, answers, **kw)


def values(column, type_, forms, concept, **kw) -> FieldRule:
    return _f(column, type_, forms, concept, VALUES, **kw)


def times(column, type_, forms, concept, **kw) -> FieldRule:
    return _f(column, type_, forms, concept, TIMES, **kw)


def first(column, type_, concept) -> FieldRule:
    return _f(column, type_, None, concept, FIRST)


def digits(column, type_, concept) -> FieldRule:
    return _f(column, type_, None, concept, DIGITS)


def legacy_coded(column, concept, answers) -> FieldRule:
    return _f(column, INT, None, concept, CODED, answers, anywhere=True)


# Answer→code pairs in the order they are tried: (answer id, code).
YES_NO = (("1065", 1), ("1066", 0))

CURRENT: tuple[FieldRule, ...] = (
    # Screening form (69).
    coded("cur_visit_type", INT, 69, "1839", (("1246", 1), ("1837", 2), ("1838", 3))),
    coded("reasons_for_current_visit", TINY, 69, "1834",
          (("7850", 1), ("9651", 2), ("11755", 3), ("1185", 4), ("11758", 5))),
    values("actual_scheduled_visit_date", DT, 69, "7029"),
    values("gravida", TINY, 69, "5624"),
    values("parity", TINY, 69, "1053"),
    coded("menstruation_status", TINY, 69, "2061", (("5989", 1), ("6496", 2))),
    values("last_menstrual_period_date", DT, 69, "1836"),
    coded("pregnancy_status", TINY, 69, "8351", YES_NO),
    values("estimated_delivery_date", DT, 69, "5596"),
    coded("reason_not_pregnant", TINY, 69, "9733",
          (("9729", 1), ("9730", 2), ("9731", 3), ("9732", 4))),
    coded("hiv_status", TINY, 69, "6709", (("664", 1), ("703", 2), ("1067", 3))),
    coded("prior_via_done", TINY, 69, "9589", YES_NO),
    coded("prior_via_result", TINY, 69, "7381", (("664", 1), ("703", 2))),
    times("prior_via_date", DT, 69, "7381"),
    values("screening_method", STR, 69, "10402"),
    coded("via_or_via_vili_test_result", TINY, 69, "9434", (("664", 1), ("703", 2), ("6971", 3))),
    values("observations_from_positive_via_or_via_vili_test", STR, 69, "9590"),
    coded("visual_impression_cervix", TINY, 69, "7484", (("1115", 1), ("7507", 2), ("7508", 3))),
    coded("visual_impression_vagina", TINY, 69, "7490", (("1115", 1), ("1447", 2), ("9181", 3))),
    # Reads the vagina concept 7490, as the current version does.
    coded("visual_impression_vulva", TINY, 69, "7490", (("1115", 1), ("1447", 2), ("9177", 3))),
    # Reads concept 9434, the VIA result, as the current version does.
    coded("hpv_test_result", TINY, 69, "9434", (("664", 1), ("703", 2), ("1138", 3))),
    coded("hpv_type", TINY, 69, "11776", (("11773", 1), ("11774", 2), ("11775", 3))),
    coded("pap_smear_test_result", TINY, 69, "7423",
          (("1115", 1), ("7417", 2), ("7419", 3), ("7420", 4), ("7418", 5), ("10055", 6))),
    coded("procedures_done_this_visit", TINY, 69, "7479",
          (("1107", 1), ("11769", 2), ("10202", 3), ("9724", 4))),
    coded("treatment_method", TINY, 69, "10380",
          (("1107", 1), ("7466", 2), ("7147", 3), ("11757", 4), ("1667", 5))),
    values("other_treatment_method_non_coded", STR, 69, "10039"),
    coded("leep_status", TINY, 69, "11762", (("11760", 1), ("11759", 2), ("10115", 3))),
    coded("cryotherapy_status", TINY, 69, "11761",
          (("10756", 1), ("11760", 2), ("11759", 3), ("10115", 4))),
    coded("thermocoagulation_status", TINY, 69, "11763",
          (("10756", 1), ("11760", 2), ("11759", 3), ("10115", 4))),
    values("screening_assessment_notes", STR, 69, "7222"),
    coded("follow_up_plan", TINY, 69, "7500",
          (("9725", 1), ("7498", 2), ("7496", 3), ("7497", 4), ("7383", 5), ("7499", 6))),
    values("screening_rtc_date", DT, 69, "5096"),
    # Dysplasia form (70).
    coded("dysp_visit_type", TINY, 70, "1839", (("1911", 1), ("1246", 1), ("1837", 2), ("1838", 3))),
    coded("dysp_history", TINY, 70, "7379", YES_NO),
    coded("dysp_past_via_result", TINY, 70, "7381", (("664", 1), ("703", 2))),
    times("dysp_past_via_result_date", DT, 70, "7381"),
    values("dysp_past_pap_smear_result", STR, 70, "7423"),
    coded("dysp_past_biopsy_result", TINY, 70, "7426",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("7421", 5))),
    times("dysp_past_biopsy_result_date", DT, 70, "7426"),
    values("dysp_past_biopsy_result_non_coded", STR, 70, "7400"),
    values("dysp_past_treatment", STR, 70, "7467"),
    values("dysp_past_treatment_specimen_pathology", STR, 70, "7579"),
    coded("dysp_satisfactory_colposcopy", TINY, 70, "7428", (("1065", 1), ("1066", 2), ("1118", 3))),
    values("dysp_colposcopy_findings", STR, 70, "7383"),
    # Answer 7474 is listed twice, so code 2 never occurs.
    coded("dysp_cervical_lesion_size", TINY, 70, "7477",
          (("7474", 1), ("7474", 2), ("7476", 3), ("9619", 4))),
    coded("dysp_visual_impression_cervix", TINY, 70, "7484",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("7421", 5))),
    coded("dysp_visual_impression_vagina", TINY, 70, "7490", (("1115", 1), ("1447", 2), ("9181", 3))),
    coded("dysp_visual_impression_vulva", TINY, 70, "7490", (("1115", 1), ("1447", 2), ("9177", 3))),
    values("dysp_procedure_done", STR, 70, "7479"),
    values("dysp_management_plan", STR, 70, "7500"),
    values("dysp_assessment_notes", STR, 70, "7222"),
    values("dysp_rtc_date", DT, 70, "5096"),
    # Gynaecological pathology form (147).
    coded("gynp_pap_smear_results", TINY, 147, "7423",
          (("1115", 1), ("7417", 2), ("7418", 3), ("7419", 4), ("7420", 5), ("7422", 6))),
    times("gynp_pap_smear_results_date", DT, 147, "7423"),
    values("gynp_biopsy_sample_collection_date", DT, 147, "10060"),
    values("gynp_diagnosis_date", DT, 147, "9728"),
    values("gynp_date_patient_notified_of_results", DT, 147, "10061"),
    coded("gynp_procedure_done", TINY, 147, "10127", (("10202", 1), ("7147", 2))),
    # The first listed answer wins, not the most severe one.
    coded("gynp_biopsy_cervix_result", TINY, 147, "7645",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("1447", 5), ("149", 6), ("8282", 7),
           ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12), ("7422", 13),
           ("9618", 14))),
    coded("gynp_leep_location", TINY, 147, "8268", (("8266", 1), ("8267", 2))),
    coded("gynp_vagina_result", TINY, 147, "7647",
          (("1115", 1), ("7492", 2), ("7491", 3), ("7435", 4), ("6537", 5), ("1447", 6), ("8282", 7),
           ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12), ("7422", 13),
           ("9618", 14))),
    coded("gynp_vulva_result", TINY, 147, "7646",
          (("1115", 1), ("7489", 2), ("7488", 3), ("7483", 4), ("9618", 5), ("1447", 6), ("8282", 7),
           ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12), ("7422", 13))),
    coded("gynp_endometrium_result", TINY, 147, "10207",
          (("1115", 1), ("9620", 2), ("8282", 3), ("8726", 4), ("9617", 5), ("9621", 6), ("7421", 7),
           ("7422", 8), ("9618", 9), ("5622", 10))),
    coded("gynp_ecc_result", TINY, 147, "10204",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("149", 5), ("8282", 6), ("9620", 7),
           ("8276", 8), ("9617", 9), ("9621", 10), ("7421", 11), ("7422", 12), ("9618", 13))),
    values("gynp_lab_test_non_coded", STR, 147, "9538"),
    values("gynp_date_patient_informed_and_referred", DT, 147, "9706"),
    coded("gynp_pathology_management_plan", STR, 147, "7500",
          (("9725", 1), ("9178", 2), ("7498", 2), ("7496", 3), ("7497", 4), ("7499", 5), ("6105", 6),
           ("7147", 7), ("7466", 8), ("10200", 9))),
    values("gynp_assessment_notes", STR, 147, "7222"),
    values("gynp_rtc_date", DT, 147, "5096"),
)

# The screening method as a code, an optional column outside the flat table.
SCREENING_METHOD_CODE = coded(
    "screening_method_code", TINY, 69, "10402", (("9434", 1), ("10420", 2), ("885", 3), ("2322", 4))
)

LEGACY: tuple[FieldRule, ...] = (
    legacy_coded("reasons_for_current_visit", "1834", (("9651", 1), ("1154", 2), ("1246", 3), ("5622", 4))),
    legacy_coded("cur_visit_type", "1839",
                 (("1838", 1), ("1837", 2), ("1246", 3), ("7850", 4), ("9569", 5))),
    first("actual_scheduled_date", DT, "7029"),
    digits("gravida", INT, "5624"),
    digits("parity", INT, "1053"),
    legacy_coded("menstruation_status", "2061", (("5989", 1), ("6496", 2))),
    first("last_menstrual_period_date", DT, "1836"),
    legacy_coded("pregnancy_status", "8351", YES_NO),
    first("estimated_delivery_date", DT, "5596"),
    legacy_coded("reason_not_pregnant", "9733", (("9729", 1), ("9730", 2), ("9731", 3), ("9732", 4))),
    legacy_coded("hiv_status", "6709", (("664", 1), ("703", 2), ("1067", 3))),
    digits("viral_load", FLOAT, "856"),
    # Concept "000" is a placeholder in this version, so these dates stay NULL.
    first("viral_load_date", DT, "000"),
    legacy_coded("prior_via_done", "9589", YES_NO),
    legacy_coded("prior_via_result", "7381", (("664", 1), ("703", 2))),
    first("prior_via_date", DT, "000"),
    legacy_coded("cur_via_result", "9590",
                 (("1115", 1), ("7469", 2), ("9593", 3), ("7472", 4), ("7293", 5), ("7470", 6),
                  ("6497", 7), ("5245", 8), ("9591", 9), ("9592", 10))),
    legacy_coded("visual_impression_cervix", "7484",
                 (("1115", 1), ("7507", 2), ("7508", 3), ("7424", 4), ("7425", 5), ("7216", 6),
                  ("6537", 7), ("7421", 8), ("5622", 9))),
    legacy_coded("visual_impression_vagina", "7490",
                 (("1115", 1), ("1447", 2), ("9181", 3), ("1116", 4), ("9177", 5), ("7492", 6),
                  ("7491", 7), ("7435", 8), ("5622", 9))),
    legacy_coded("visual_impression_vulva", "7490",
                 (("1115", 1), ("1447", 2), ("9177", 3), ("1116", 4), ("7489", 5), ("7488", 6),
                  ("7483", 7), ("5622", 8))),
    legacy_coded("via_procedure_done", "7479",
                 (("1107", 1), ("6511", 2), ("7466", 3), ("7147", 4), ("9724", 5), ("6510", 6),
                  ("885", 7), ("7478", 8), ("7553", 9), ("1907", 10), ("441", 11), ("2062", 12),
                  ("7648", 13), ("9434", 14), ("5275", 15), ("6220", 16), ("5622", 17))),
    first("other_via_procedure_done", STR, "1915"),
    legacy_coded("via_management_plan", "7500",
                 (("9725", 1), ("9178", 2), ("7497", 3), ("7383", 4), ("7499", 5), ("7496", 6),
                  ("7498", 7), ("7465", 8), ("7466", 9), ("1496", 10), ("1107", 11), ("6102", 12),
                  ("7478", 13), ("6511", 14), ("5276", 15), ("10200", 16), ("5622", 17))),
    first("other_via_management_plan", STR, "1915"),
    first("via_assessment_notes", STR, "7222"),
    first("via_rtc_date", DT, "5096"),
    legacy_coded("history_of_dysplasia", "7379", YES_NO),
    legacy_coded("previous_via_result", "7381", (("664", 1), ("703", 2))),
    first("previous_via_result_date", DT, "000"),
    legacy_coded("most_recent_pap_smear_result", "7423",
                 (("1115", 1), ("7417", 2), ("7418", 3), ("7419", 4), ("7420", 5), ("7421", 6),
                  ("7422", 7))),
    legacy_coded("most_recent_biopsy_result", "7426",
                 (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("7421", 5))),
    first("prior_biopsy_result_date", DT, "000"),
    first("most_recent_biopsy_result_other", STR, "7400"),
    first("prior_biopsy_result_date_other", DT, "000"),
    first("date_patient_informed_referred", DT, "9706"),
    legacy_coded("past_dysplasia_treatment", "7467", (("7466", 1), ("7147", 2), ("7465", 3), ("5622", 4))),
    legacy_coded("treatment_specimen_pathology", "7579",
                 (("1115", 1), ("149", 2), ("9620", 3), ("7424", 4), ("7425", 5), ("7216", 6),
                  ("7421", 7), ("9618", 8))),
    legacy_coded("satisfactory_colposcopy", "7428", (("1065", 1), ("1066", 0), ("1118", 2))),
    legacy_coded("colposcopy_findings", "7383",
                 (("1115", 1), ("7469", 2), ("7473", 3), ("7470", 4), ("7471", 5), ("7472", 6))),
    legacy_coded("cervical_lesion_size", "7477", (("7474", 1), ("9619", 2), ("7476", 3))),
    first("other_dysplasia_procedure_done", STR, "1915"),
    legacy_coded("dysplasia_mgmt_plan", "7500",
                 (("9725", 1), ("9178", 2), ("7497", 3), ("7383", 4), ("7499", 5), ("5622", 6))),
    first("other_dysplasia_mgmt_plan", STR, "1915"),
    first("dysplasia_assesment_notes", STR, "7222"),
    first("dysplasia_rtc_date", DT, "5096"),
    legacy_coded("leep_location", "8268", (("8266", 1), ("8267", 2))),
    legacy_coded("pathology_cervical_exam_findings", "7645",
                 (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("1447", 5), ("149", 6),
                  ("8282", 7), ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12),
                  ("7422", 13), ("9618", 14))),
    legacy_coded("pathology_vaginal_exam_findings", "7647",
                 (("1115", 1), ("7492", 2), ("7491", 3), ("7435", 4), ("6537", 5), ("1447", 6),
                  ("8282", 7), ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12),
                  ("7422", 13), ("9618", 14))),
    legacy_coded("pathology_vulval_exam_findings", "7646",
                 (("1115", 1), ("7489", 2), ("7488", 3), ("7483", 4), ("9618", 5), ("1447", 6),
                  ("8282", 7), ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12),
                  ("7422", 13))),
    legacy_coded("endometrium_biopsy_exam_findings", "10207",
                 (("1115", 1), ("8276", 2), ("9617", 3), ("9621", 4), ("9618", 5), ("7421", 6),
                  ("8282", 7), ("9620", 8), ("7422", 9))),
    legacy_coded("endocervical_curettage_exam_findings", "10204",
                 (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("149", 5), ("8282", 6),
                  ("9620", 7), ("8276", 8), ("9617", 9), ("9621", 10), ("7421", 11), ("7422", 12),
                  ("9618", 13))),
    legacy_coded("biopsy_results_mgmt_plan", "7500",
                 (("9725", 1), ("9178", 2), ("7498", 2), ("7496", 3), ("7497", 4), ("7499", 5),
                  ("6105", 6), ("7147", 7), ("7466", 8), ("10200", 9))),
    legacy_coded("cancer_staging", "9868", (("9852", 1), ("9856", 2), ("9860", 3), ("9864", 4))),
    _f("next_app_date", DT, None, "", ALWAYS_NULL),
)

FORM_SCOPED: tuple[FieldRule, ...] = (
    coded("cur_visit_type_via", INT, 69, "1839", (("1911", 1), ("1246", 2), ("1837", 3), ("1838", 4))),
    values("actual_scheduled_date", DT, 69, "7029"),
    values("gravida", SMALL, 69, "5624"),
    values("parity", SMALL, 69, "1053"),
    coded("menstruation_status", SMALL, 69, "2061", (("5989", 1), ("6496", 2))),
    values("last_menstrual_period_date", DT, 69, "1836"),
    # This rule has no form test in that version.
    coded("pregnancy_status", SMALL, None, "8351", YES_NO),
    values("estimated_delivery_date", DT, 69, "5596"),
    coded("reason_not_pregnant", SMALL, 69, "9733", (("9729", 1), ("9730", 2), ("9731", 3), ("9732", 4))),
    coded("hiv_status", SMALL, 69, "6709", (("664", 1), ("703", 2), ("1067", 3))),
    values("viral_load", INT, (69, 70), "856"),
    times("viral_load_date", DT, (69, 70), "856"),
    coded("prior_via_done", SMALL, 69, "9589", YES_NO),
    coded("prior_via_result", SMALL, 69, "7381", (("664", 1), ("703", 2))),
    # Tests 9859 for answer 1065 but reads the time of 7381.
    times("prior_via_result_date", DT, 69, "9859", read_concept="7381", when_answer="1065"),
    values("cur_via_result", STR, 69, "9590"),
    values("visual_impression_cervix", STR, 69, "7484"),
    coded("visual_impression_vagina", SMALL, 69, "7490", (("1115", 1), ("1447", 2), ("9181", 3))),
    coded("visual_impression_vulva", SMALL, 69, "7487", (("1115", 1), ("1447", 2), ("9177", 3))),
    values("via_procedure_done", STR, 69, "7479"),
    values("other_via_procedure_done", STR, 69, "1915"),
    coded("via_management_plan", SMALL, 69, "7500",
          (("9725", 1), ("9178", 2), ("7496", 3), ("7497", 4), ("7383", 5), ("7499", 6), ("5622", 7))),
    values("via_management_plan_freetext", STR, 69, "1915"),
    values("via_assessment_notes", STR, 69, "7222"),
    values("via_rtc_date", DT, 69, "5096"),
    coded("cur_visit_type_dysplasia", SMALL, 70, "1839",
          (("1911", 1), ("1246", 2), ("1837", 3), ("1838", 4))),
    coded("prior_dysplasia_history", SMALL, 70, "7379", YES_NO),
    coded("previous_via_result", SMALL, 70, "7381", (("664", 1), ("703", 2))),
    times("previous_via_result_date", DT, 70, "7381"),
    coded("prior_pap_smear_result", SMALL, 70, "7423",
          (("1115", 1), ("7417", 2), ("7418", 3), ("7419", 4), ("7420", 5), ("7421", 6), ("7422", 7))),
    coded("prior_biopsy_result", SMALL, 70, "7426",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("7421", 5))),
    times("prior_biopsy_result_date", DT, 70, "7426"),
    values("other_biopsy_result_freetext", STR, 70, "7400"),
    times("other_biopsy_result_freetext_date", DT, 70, "7400"),
    values("date_patient_informed_and_referred", DT, 70, "9706"),
    values("past_treatment_of_dysplasia", STR, 70, "7467"),
    values("past_treatment_of_dysplasia_freetext", STR, 70, "1915"),
    coded("treatment_specimen_pathology", SMALL, 70, "7579",
          (("1115", 1), ("149", 2), ("9620", 3), ("7424", 4), ("7425", 5), ("7216", 6), ("7421", 7),
           ("9618", 8))),
    coded("satisfactory_colposcopy", SMALL, 70, "7428", (("1065", 1), ("1066", 0), ("1118", 2))),
    values("colposcopy_findings", STR, 70, "7383"),
    coded("cervical_lesion_size", SMALL, 70, "7477", (("7474", 1), ("9619", 2), ("7476", 3))),
    # Matches an answer prefix: 11150 counts as 1115.
    coded("dysplasia_cervix_impression", SMALL, 70, "7484",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("7421", 5)), prefix_match=True),
    coded("dysplasia_vagina_impression", SMALL, 70, "7490", (("1115", 1), ("1447", 2), ("9181", 3))),
    coded("dysplasia_vulva_impression", SMALL, 70, "7487", (("1115", 1), ("1447", 2), ("9177", 3))),
    values("dysplasia_procedure_done", SMALL, 70, "7479"),
    values("dysplasia_procedure_done_freetext", STR, 70, "1915"),
    values("dysplasia_management_plan", STR, 70, "7500"),
    values("dysplasia_management_plan_freetext", STR, 70, "1915"),
    values("dysplasia_assessment_notes", STR, 70, "7222"),
    values("dysplasia_rtc_date", DT, 70, "5096"),
    # Matches an answer prefix, and reads HSIL as 7421.
    coded("gyn_path_pap_smear_results", SMALL, 147, "7423",
          (("1115", 1), ("7417", 2), ("7418", 3), ("7419", 4), ("7421", 5), ("7422", 6)), prefix_match=True),
    times("gyn_path_pap_smear_results_date", DT, 147, "7423"),
    values("biopsy_workup_date", DT, 147, "10060"),
    # Tests 9728 but reads the values of 9278.
    values("diagnosis_date", DT, 147, "9728", read_concept="9278"),
    values("date_patient_notified_of_biopsy_results", DT, 147, "10061"),
    coded("gyn_path_procedure_done", SMALL, 147, "10127", (("10202", 1), ("7147", 2))),
    values("cervix_biopsy_results", STR, 147, "7645"),
    coded("leep_location", SMALL, 147, "8268", (("8266", 1), ("8267", 2))),
    coded("pathology_vaginal_exam_findings", SMALL, 147, "7647",
          (("1115", 1), ("7492", 2), ("7491", 3), ("7435", 4), ("6537", 5), ("1447", 6), ("8282", 7),
           ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12), ("7422", 13),
           ("9618", 14))),
    coded("pathology_vulval_exam_findings", SMALL, 147, "7646",
          (("1115", 1), ("7489", 2), ("7488", 3), ("7483", 4), ("9618", 5), ("1447", 6), ("8282", 7),
           ("9620", 8), ("8276", 9), ("9617", 10), ("9621", 11), ("7421", 12), ("7422", 13))),
    coded("endometrium_biopsy_exam_findings", SMALL, 147, "10207",
          (("1115", 1), ("8276", 2), ("9617", 3), ("9621", 4), ("9618", 5), ("7421", 6), ("8282", 7),
           ("9620", 8), ("7422", 9))),
    coded("endocervical_curettage_exam_findings", SMALL, 147, "10204",
          (("1115", 1), ("7424", 2), ("7425", 3), ("7216", 4), ("149", 5), ("8282", 6), ("9620", 7),
           ("8276", 8), ("9617", 9), ("9621", 10), ("7421", 11), ("7422", 12), ("9618", 13))),
    values("lab_test_freetext", STR, 147, "9538"),
    values("date_patient_informed_and_referred_gyn_path", DT, 147, "9706"),
    values("biopsy_results_management_plan", STR, 147, "7500"),
    values("gyn_path_assessment_notes", STR, 147, "7222"),
    coded("cancer_staging", SMALL, 147, "9868", (("9852", 1), ("9856", 2), ("9860", 3), ("9864", 4))),
    values("gyn_path_rtc_date", DT, 147, "5096"),
)

PROFILES: dict[str, tuple[FieldRule, ...]] = {
    "current": CURRENT,
    "legacy": LEGACY,
    "form_scoped": FORM_SCOPED,
}

# The return-to-clinic column each profile carries into the clinical links.
RTC_COLUMN = {"current": "screening_rtc_date", "form_scoped": "via_rtc_date", "legacy": "next_app_date"}


def profile_rules(profile: str) -> tuple[FieldRule, ...]:
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}") from None


def form_rules(form: int, profile: str = "current") -> tuple[FieldRule, ...]:
    """The rules of one form, in output order."""
    return tuple(r for r in profile_rules(profile) if r.forms is not None and form in r.forms)


def coded_value_rules(profile: str = "current") -> tuple[FieldRule, ...]:
    """Form-scoped rules that map answers to codes."""
    return tuple(r for r in profile_rules(profile) if r.kind == CODED and r.answers and r.forms is not None)
