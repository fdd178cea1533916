"""Lookup data for detecting personal names and generating surrogates."""

# Common given names, by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika
        Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward François George Hans
        Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Nicolas Paul
        Peter Pierre Rahul Richard Robert Stefan Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# A capitalised word that follows one of these honorifics is treated as a name.
HONORIFICS = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()

# Surname suffixes that indicate gender.
GENDERED_SUFFIXES = "ová ova ska ski ова ов ева ев ина ин ская ский ου ος ης".split()

# Maps each character-class regex to its replacement characters. The first matching pattern is used.
REPLACEMENT_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭",
    r"\p{L}": "bcdfghjklmnprstvz",
}
