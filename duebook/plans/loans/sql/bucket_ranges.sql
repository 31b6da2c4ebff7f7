SELECT * FROM (
    VALUES ('Regular', 0, 0), ('1-30', 1, 30), ('31-60', 31, 60), ('61-90', 61, 90), ('91-120', 91, 120),
        ('121-150', 121, 150), ('151-180', 151, 180), ('181-270', 181, 270), ('271-365', 271, 365),
        ('366-450', 366, 450), ('451-540', 451, 540), ('541+', 541, 2147483647)
) ranges(dpd, low, high)
