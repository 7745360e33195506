"""Rows that each job returns for the hand-written school in ``edge``: dates as ISO text,
floating-point numbers to six places, sorted by their text."""

ROWS = {
    "at_risk_students": [
    ],
    "attendance_exact_duplicates": [
    ],
    "attendance_quarantine": [
        ('3', '2', '1', '2024-03-05', 'absent', ('grade',)),
        ('8', '2', '2', 'n/a', '40', ('attendance_date',)),
    ],
    "birth_year_performance": [
        (2009, 70.0, 1, 1),
        (2010, 90.0, 4, 1),
        (None, 45.0, 3, 1),
    ],
    "class_enrollment": [
        ('1', 'Algebra', 'Spring', 2024, 2, 4),
        ('1', 'Algebra', 'Summer', 2024, 1, 1),
        ('2', 'Drawing', 'Fall', 2024, 1, 1),
    ],
    "class_grade_spread": [
        ('1', 'Algebra', 4, 60, 90, 85.0, 14.142136),
        ('2', 'Drawing', 2, 40, 70, 55.0, 21.213203),
        ('3', 'Algebra', 1, 50, 50, 50.0, None),
    ],
    "class_semester_change": [
        ('1', '1', 'Spring', 2024, '2024-01-10', 76.666667, 4, None, None),
        ('1', '2', 'Summer', 2024, '2024-06-20', 90.0, 1, 76.666667, 13.333333),
        ('2', '3', 'Fall', 2024, '2024-09-01', 70.0, 1, None, None),
    ],
    "class_semester_rank": [
        ('1', 'Algebra', 'Spring', 2024, 76.666667, 4, 1),
        ('1', 'Algebra', 'Summer', 2024, 90.0, 1, 1),
        ('2', 'Drawing', 'Fall', 2024, 70.0, 1, 1),
    ],
    "daily_rolling_average": [
        ('2024-01-10', 1, 1, 80.0),
        ('2024-03-05', 3, 3, 80.0),
        ('2024-06-20', 2, 2, 90.0),
        ('2024-08-01', 1, 1, 50.0),
        ('2025-01-05', 1, 1, 70.0),
    ],
    "data_quality_report": [
        ('invalid_values', 'raw_attendance.attendance_date', 1),
        ('invalid_values', 'raw_attendance.grade', 1),
        ('invalid_values', 'raw_semesters.start_datetime', 1),
        ('invalid_values', 'raw_students.birthdate', 1),
        ('invalid_values', 'raw_students.grade_level', 1),
        ('invalid_values', 'raw_teachers.hire_date', 1),
        ('missing_references', 'attendance_class', 1),
        ('missing_references', 'attendance_student', 1),
        ('missing_references', 'class_teacher', 1),
        ('overlapping_dates', 'raw_attendance.attendance_date', 1),
        ('uncovered_dates', 'raw_attendance.attendance_date', 2),
    ],
    "gender_nationality_rollup": [
        ('F', 'PT', True, True, 90.0, 4),
        ('F', None, True, False, 90.0, 4),
        ('M', 'CN', True, True, 45.0, 3),
        ('M', None, True, False, 45.0, 3),
        (None, 'CN', False, True, 45.0, 3),
        (None, 'NG', False, True, 70.0, 1),
        (None, 'NG', True, True, 70.0, 1),
        (None, 'PT', False, True, 90.0, 4),
        (None, None, False, False, 74.285714, 8),
        (None, None, True, False, 70.0, 1),
    ],
    "grade_histogram_by_semester": [
        ('Fall', 2024, '70-79', 1, 1.0),
        ('Spring', 2024, '60-69', 1, 0.2),
        ('Spring', 2024, '80-89', 1, 0.2),
        ('Spring', 2024, '90-100', 2, 0.4),
        ('Spring', 2024, 'missing', 1, 0.2),
        ('Summer', 2024, '90-100', 1, 1.0),
    ],
    "grade_level_performance": [
        (8, 'Spring', 2024, 76.666667, 4),
        (8, 'Summer', 2024, 90.0, 1),
        (9, 'Fall', 2024, 70.0, 1),
    ],
    "monthly_grade_trends": [
        (2024, 1, 80.0, 1, 1),
        (2024, 3, 80.0, 3, 2),
        (2024, 6, 90.0, 2, 1),
        (2024, 8, 50.0, 1, 1),
        (2025, 1, 70.0, 1, 1),
    ],
    "nationality_semester_trend": [
        ('CN', 'Spring', 2024, None, 1),
        ('NG', 'Fall', 2024, 70.0, 1),
        ('PT', 'Spring', 2024, 90.0, 3),
        ('PT', 'Summer', 2024, 90.0, 1),
    ],
    "semester_pass_rates": [
        ('Fall', 2024, 9, 1, 1, 1.0),
        ('Spring', 2024, 8, 3, 3, 1.0),
        ('Summer', 2024, 8, 1, 1, 1.0),
    ],
    "student_attendance_days": [
        ('1', 'Spring', 2024, 3, 3, '2024-01-10', '2024-06-20'),
        ('1', 'Summer', 2024, 1, 1, '2024-06-20', '2024-06-20'),
        ('10', 'Fall', 2024, 1, 1, '2025-01-05', '2025-01-05'),
        ('2', 'Spring', 2024, 1, 1, '2024-03-05', '2024-03-05'),
    ],
    "student_longest_gap": [
        ('1', '2024-01-10', '2024-06-20', 3, 107),
        ('10', '2025-01-05', '2025-01-05', 1, 0),
        ('2', '2024-03-05', '2024-08-01', 2, 149),
    ],
    "student_report_card": [
        ('1', 'Spring', 2024, '1', 'Algebra', 85.0, 2, 2, 80, 90),
        ('1', 'Summer', 2024, '1', 'Algebra', 90.0, 1, 1, 90, 90),
        ('10', 'Fall', 2024, '2', 'Drawing', 70.0, 1, 1, 70, 70),
        ('2', 'Spring', 2024, '1', 'Algebra', None, 1, 0, None, None),
    ],
    "student_running_average": [
        ('1', '2024-01-10', 1, 1, 80.0),
        ('1', '2024-03-05', 1, 2, 90.0),
        ('1', '2024-06-20', 2, 4, 90.0),
        ('10', '2025-01-05', 1, 1, 70.0),
        ('2', '2024-03-05', 1, 1, None),
        ('2', '2024-08-01', 1, 2, 50.0),
    ],
    "student_semester_change": [
        ('1', '1', 'Spring', 2024, '2024-01-10', 90.0, None, None),
        ('1', '2', 'Summer', 2024, '2024-06-20', 90.0, 90.0, 0.0),
        ('10', '3', 'Fall', 2024, '2024-09-01', 70.0, None, None),
        ('2', '1', 'Spring', 2024, '2024-01-10', None, None, None),
    ],
    "student_semester_rank": [
        ('1', 'Ana', 'Silva', 'Spring', 2024, 90.0, 1),
        ('1', 'Ana', 'Silva', 'Summer', 2024, 90.0, 1),
        ('10', 'Cy', 'Okoro', 'Fall', 2024, 70.0, 1),
        ('2', 'Bo', 'Li, Jr', 'Spring', 2024, None, 2),
    ],
    "subject_performance": [
        ('Math', 74.0, 6, 1),
    ],
    "teacher_performance": [
        ('T1', 'Eli', 'Haddad', 'Math', 74.0, 6),
    ],
    "teacher_semester_performance": [
        ('T1', 'Math', 'Spring', 2024, 76.666667, 4),
        ('T1', 'Math', 'Summer', 2024, 90.0, 1),
    ],
    "teacher_tenure_performance": [
        (8, 80.0, 5, 1),
    ],
    "teacher_workload": [
        ('T1', 'Eli', 'Haddad', 2, 2, 6),
        ('T2', 'Fay', 'Berg', 0, 0, 0),
    ],
    "top_students_per_class": [
        ('1', 'Spring', 2024, '1', 85.0, 2, 1),
        ('1', 'Summer', 2024, '1', 90.0, 1, 1),
        ('2', 'Fall', 2024, '10', 70.0, 1, 1),
    ],
    "validate_casts": [
        ('raw_attendance', 'attendance_date', 8, 0, 1),
        ('raw_attendance', 'attendance_id', 8, 0, 0),
        ('raw_attendance', 'class_id', 8, 0, 0),
        ('raw_attendance', 'grade', 8, 0, 1),
        ('raw_attendance', 'student_id', 8, 0, 0),
        ('raw_classes', 'grade_level', 3, 0, 0),
        ('raw_semesters', 'end_datetime', 5, 0, 0),
        ('raw_semesters', 'start_datetime', 5, 0, 1),
        ('raw_semesters', 'year', 5, 0, 0),
        ('raw_students', 'birthdate', 4, 0, 1),
        ('raw_students', 'grade_level', 4, 0, 1),
        ('raw_teachers', 'hire_date', 2, 0, 1),
    ],
    "validate_period_coverage": [
        ('2024-06-20', 2, 1),
        ('2024-08-01', 0, 1),
        (None, 0, 1),
    ],
    "validate_references": [
        ('attendance_class', '99', 1),
        ('attendance_student', '7', 1),
        ('class_teacher', 'T9', 1),
    ],
    "validate_unique_keys": [
    ],
    "vw_avg_grade_by_class": [
        ('1', 'Algebra', 'Spring', 2024, 76.666667, 4),
        ('1', 'Algebra', 'Summer', 2024, 90.0, 1),
        ('2', 'Drawing', 'Fall', 2024, 70.0, 1),
    ],
    "vw_avg_grade_by_gender": [
        ('F', 90.0, 4),
        ('M', 45.0, 3),
        (None, 70.0, 1),
    ],
    "vw_avg_grade_by_nationality": [
        ('CN', 45.0, 3),
        ('NG', 70.0, 1),
        ('PT', 90.0, 4),
    ],
    "vw_class_ranking": [
        ('1', 'Algebra', 80.0, 5),
        ('2', 'Drawing', 55.0, 2),
        ('3', 'Algebra', 50.0, 1),
    ],
    "vw_daily_grades": [
        ('2024-01-10', 2024, 1, 10, 80.0, 1),
        ('2024-03-05', 2024, 3, 5, 80.0, 3),
        ('2024-06-20', 2024, 6, 20, 90.0, 2),
        ('2024-08-01', 2024, 8, 1, 50.0, 1),
        ('2025-01-05', 2025, 1, 5, 70.0, 1),
    ],
    "vw_grade_trends": [
        ('Fall', 2024, 70.0, 1),
        ('Spring', 2024, 82.5, 5),
        ('Summer', 2024, 90.0, 1),
    ],
    "vw_student_grade_history": [
        ('1', 'Ana', 'Silva', 'Algebra', 'Spring', 2024, '2024-01-10', 80),
        ('1', 'Ana', 'Silva', 'Algebra', 'Spring', 2024, '2024-06-20', 90),
        ('1', 'Ana', 'Silva', 'Algebra', 'Summer', 2024, '2024-06-20', 90),
        ('10', 'Cy', 'Okoro', 'Drawing', 'Fall', 2024, '2025-01-05', 70),
        ('2', 'Bo', 'Li, Jr', 'Algebra', 'Spring', 2024, '2024-03-05', None),
    ],
    "vw_student_ranking": [
        ('1', 'Ana', 'Silva', 'Spring', 2024, 90.0),
        ('1', 'Ana', 'Silva', 'Summer', 2024, 90.0),
        ('10', 'Cy', 'Okoro', 'Fall', 2024, 70.0),
        ('2', 'Bo', 'Li, Jr', 'Spring', 2024, None),
    ],
    "weekday_grade_pattern": [
        ('Sunday', 70.0, 1, 1),
        ('Thursday', 76.666667, 3, 2),
        ('Tuesday', 80.0, 3, 1),
        ('Wednesday', 80.0, 1, 1),
    ],
}
